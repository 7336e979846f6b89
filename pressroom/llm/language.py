"""Language identification that weighs the text with what surrounds it.

Three kinds of evidence are combined by Bayes' rule:

* the text itself, by the likelihood of its byte trigrams under each language;
* the language that the page's markup or the document's record declares, by how often
  texts of each language come with that declaration;
* where the text comes from.  The languages seen at its host are smoothed with those
  of the host's address suffix, and these with those of the whole corpus, so a host
  with few pages leans on its suffix.

Both tables of counts are grouped aggregations over all rows, weighted by what the
texts alone say.  Missing evidence leaves the others to decide.

The trigram model is fitted on at most ``SAMPLE`` labelled texts for each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.tables import read_table
from pressroom.operators.ranking import top_k
from pressroom.session import stored

SAMPLE = 500
SMOOTHING_ROWS = 10.0
_CELLS = 1 << 16
_PART_BYTES = 1 << 20
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_NEUTRAL = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def _trigrams(text: bytes) -> np.ndarray:
    """Cell of each byte trigram; trigrams without letters are left out."""
    b = np.frombuffer(text.translate(_LOWER).translate(_NEUTRAL), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, np.uint32)
    three = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
    return (three[three != 0x202020] * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _parts(text: str | None) -> Iterator[np.ndarray]:
    """The trigrams of a text of any length, with a space around it."""
    data = f" {text or ''} ".encode()
    for at in range(0, len(data), _PART_BYTES):
        yield _trigrams(data[at : at + _PART_BYTES + 2])


class TrigramModel:
    """Log probabilities of trigram cells for each language."""

    def __init__(self, languages: list[str], logs: np.ndarray):
        self.languages, self.logs = languages, logs

    def score(self, text: str | None) -> tuple[np.ndarray, int]:
        """Log likelihood of the text in each language, and its number of trigrams."""
        total, n = np.zeros(len(self.languages)), 0
        for cells in _parts(text):
            total += self.logs[cells].sum(0, dtype=np.float64)
            n += len(cells)
        return total, n


def fit_trigrams(labelled: DataFrame, id_col: str, text_col: str, label_col: str, sample: int = SAMPLE) -> TrigramModel:
    """Fit on up to ``sample`` texts of each language, chosen by a hash of their ids.

    Only a table of fixed size for each language reaches the driver.
    """
    ids = labelled.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    chosen = top_k(ids, ["_label"], [F.xxhash64("_id"), F.col("_id")], sample, salt_col=F.xxhash64("_id")).select("_id", "_label")
    texts = labelled.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, group in batch.groupby("_label"):
                seen = np.zeros(_CELLS, np.int64)
                for text in group["_text"]:
                    for cells in _parts(text):
                        seen += np.bincount(cells, minlength=_CELLS)
                used = np.flatnonzero(seen)
                yield pd.DataFrame({"label": label, "cell": used, "n": seen[used]})

    counts = texts.mapInPandas(count, "label string, cell int, n long").groupBy("label", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["label"].unique())
    table = np.full((_CELLS, len(languages)), 0.5)
    table[counts["cell"], counts["label"].map(languages.index).astype(int)] += counts["n"]
    return TrigramModel(languages, np.log(table / table.sum(0)).astype(np.float32))


def _smoothed(rows: DataFrame, by: str, shares: list[str], parent: dict[str, Column]) -> list[Column]:
    """Shares of the languages in a group, with ``SMOOTHING_ROWS`` rows of its parent's."""
    total = sum(F.col(f"{by}_{s}") for s in shares)
    return [((F.col(f"{by}_{s}") + SMOOTHING_ROWS * parent[s]) / (total + SMOOTHING_ROWS)) for s in shares]


def identify(rows: DataFrame, model: TrigramModel) -> DataFrame:
    """The language of each row.

    ``rows`` has ``text`` and, each null where unknown, ``declared``, ``host`` and
    ``suffix``; all other columns are kept.  Adds

    * ``language``, the most probable one, and ``confidence``, its probability;
    * ``text_language``, the one that the text alone suggests;
    * ``accepted``: whether the text is in one of the model's languages.  It is not if it
      has no letters, or if another language is more probable.  To be in another language
      is one more choice for all kinds of evidence; its trigrams are random.

    A model that was fitted without labelled texts can't tell: all four are then null.
    """
    names, others = model.languages, [c for c in rows.columns if c != "text"]
    if not names:
        nothing = {"language": "string", "confidence": "double", "text_language": "string", "accepted": "boolean"}
        return rows.select(*others, *[F.lit(None).cast(t).alias(c) for c, t in nothing.items()])
    choices = [*names, None]
    shares = [f"p{i}" for i in range(len(choices))]

    @F.pandas_udf("logs array<double>, letters boolean")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [model.score(t) for t in batch]
            logs, n = np.array([x for x, _ in found]).reshape(-1, len(names)), np.array([x for _, x in found])
            logs = np.column_stack([logs, -n * np.log(_CELLS)])
            # Each byte is part of three trigrams, so their logs count a third.
            logs = (logs - logs.max(1, keepdims=True)) / 3
            yield pd.DataFrame({"logs": list(logs), "letters": n > 0})

    scored = rows.select(*others, score(F.col("text")).alias("_s"))
    scored = stored(scored.select(*others, F.col("_s.logs").alias("_logs"), F.col("_s.letters").alias("_letters")), "language")

    odds = [F.exp(F.col("_logs")[i]) for i in range(len(choices))]
    scored = scored.withColumns({s: o / sum(odds) for s, o in zip(shares, odds)})
    sums = lambda prefix: [F.sum(F.when(F.col("_letters"), F.col(s)).otherwise(0.0)).alias(f"{prefix}_{s}") for s in shares]
    overall = scored.agg(*sums("all")).first()
    everywhere = [((overall[i] or 0.0) + 1) / (sum(x or 0.0 for x in overall) + len(choices)) for i in range(len(choices))]

    hosts = scored.groupBy("host", "suffix").agg(*sums("host"))
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"host_{s}").alias(f"suffix_{s}") for s in shares])
    by_suffix = _smoothed(suffixes, "suffix", shares, {s: F.lit(e) for s, e in zip(shares, everywhere)})
    suffixes = suffixes.where("suffix is not null").select(F.col("suffix").alias("_suffix"), *[c.alias(f"parent_{s}") for c, s in zip(by_suffix, shares)])
    hosts = hosts.where("host is not null").join(suffixes, F.col("suffix") == F.col("_suffix"), "left")
    parents = {s: F.coalesce(f"parent_{s}", F.lit(e)) for s, e in zip(shares, everywhere)}
    by_host = _smoothed(hosts, "host", shares, parents)
    hosts = hosts.select(F.col("host").alias("_host"), F.col("suffix").alias("_suffix"), *[c.alias(f"prior_{s}") for c, s in zip(by_host, shares)])
    declared = scored.where("declared is not null").groupBy(F.col("declared").alias("_declared")).agg(*sums("said"))

    joined = (
        scored.join(hosts, (F.col("host") == F.col("_host")) & F.col("suffix").eqNullSafe(F.col("_suffix")), "left")
        .join(declared, F.col("declared") == F.col("_declared"), "left")
    )
    prior = [F.coalesce(f"prior_{s}", F.lit(e)) for s, e in zip(shares, everywhere)]
    # How often texts of a language come with the declaration, of all its texts.
    said = [F.coalesce((F.col(f"said_{s}") + 0.1) / F.lit((overall[i] or 0.0) + 1), F.lit(1.0)) for i, s in enumerate(shares)]
    logs = F.array(*[F.col("_logs")[i] + F.log(prior[i]) + F.log(said[i]) for i in range(len(choices))])
    best = F.array_max("_all")
    known = lambda values: F.slice(values, 1, len(names))
    name = lambda values: F.element_at(F.array(*map(F.lit, names)), F.array_position(known(values), F.array_max(known(values))).cast("int"))
    total = F.aggregate("_all", F.lit(0.0), lambda t, x: t + F.exp(x - best))
    return joined.withColumn("_all", logs).select(
        *others,
        name(F.col("_all")).alias("language"),
        (F.exp(F.array_max(known(F.col("_all"))) - best) / total).alias("confidence"),
        name(F.col("_logs")).alias("text_language"),
        (F.col("_letters") & (F.array_max(known(F.col("_all"))) == best)).alias("accepted"),
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Text, declared language, host and address suffix of web pages (``url``, ``html``)."""
    html = F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    no_code = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    known = lambda value: F.when(value != "", value)
    return pages.select(
        "page_id", no_code.alias("text"), known(declared).alias("declared"), known(host).alias("host"), known(F.regexp_extract(host, r"\.([^.]+)$", 1)).alias("suffix")
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents (``text``, ``lang``, ``source``) as evidence; their source stands for the host."""
    return docs.withColumns({"declared": F.lower("lang"), "host": F.col("source"), "suffix": F.lit(None).cast("string")})


def corpus_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document and every web page.

    A row has either a ``doc_id`` or a ``page_id``.  The trigram model is fitted on
    labelled documents.
    """
    docs = read_table(spark, base_dir, "documents")
    documents = document_evidence(docs.select("doc_id", "text", "lang", "source")).drop("lang", "source")
    rows = documents.unionByName(page_evidence(read_table(spark, base_dir, "pages")), allowMissingColumns=True)
    return identify(rows, fit_trigrams(docs, "doc_id", "text", "lang")).select(
        "doc_id", "page_id", "host", "declared", "language", "confidence", "text_language", "accepted"
    )
