"""Find personal data and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Each distinct value is a protected entity.  Other terms of the texts that mention it may
reveal it even when it is masked, and the corpus tells how strongly: the pointwise mutual
information of term and entity, as a share of the entity's own information, is

    1 - ln(n_term / (n_both * trust)) / ln(n_documents / n_entity)

where n_term counts all documents with the term, n_entity those that mention the
entity, and n_both those that do both.  The share is 1 if the term occurs nowhere else,
and 0 if it says nothing.  In all documents that mention the entity, terms above
``GENERALISE`` are replaced by a general label, and terms above ``REMOVE`` are removed,
wherever they stand.  A term is any run of letters or digits.

The trust grows with the number of different texts t that have both: 1 - 1 / t**2.  A single
text proves no connection, since all its words stand beside the entity.

A null text counts as empty.  Positions are code points, with the end exclusive.
Everything runs as built-in column functions.  Mentions and terms are rows of their
own, so a text with very many of them is no heavier than many texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.llm.tables import read_table
from pressroom.session import stored

GENERALISE = 0.8
REMOVE = 0.95
TERM = "term"

# Possessive quantifiers and the look-behinds keep the search linear in long runs of
# word characters or digits; they don't change what is found.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, TERM]
_IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Accents that are characters of their own belong to their letters.
_WORD = r"[\p{L}\p{M}\p{N}]++"
_BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]++"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether every second digit from the right, doubled, makes the digit sum a multiple of ten."""
    digits = F.regexp_extract_all(F.reverse(_digits(value)), F.lit("[0-9]"), F.lit(0))
    terms = F.transform(digits, lambda d, i: F.when(i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(terms, F.lit(0), lambda total, d: total + d) % 10 == 0


def _holds(kind: Column, value: Column) -> Column:
    """The checks that a pattern alone can't make."""
    n = F.length(_digits(value))
    return (
        F.when(kind == "ip", value.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$"))
        .when(kind == "card", n.between(16, 19) & _passes_luhn(value))
        .when(kind == "phone", n.between(8, 15))
        .otherwise(True)
    )


def _matches(text: Column, pattern: str, values: Column, **more: Column) -> Column:
    """The matches of a pattern: their number, ``value``, and ``gap``, the length of the text since the one before."""
    zipped = F.arrays_zip(values.alias("value"), F.split(text, pattern, -1).alias("gap"), *[c.alias(n) for n, c in more.items()])
    return F.transform(zipped, lambda x, i: F.struct(
        i.alias("number"), x["value"].alias("value"), F.length(x["gap"]).cast("long").alias("gap"), *[x[n].alias(n) for n in more]))


def _placed(rows: DataFrame, *text: str) -> DataFrame:
    """Matches with their ``start`` and ``end``; the columns ``text`` tell which ones share a text and a pattern."""
    upto = Window.partitionBy(*text).orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("value")).over(upto)
    return rows.where("value is not null").withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).drop("number", "gap")


def mentions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per mention: _id, kind, value, start and end.  ``_text`` is a hash of the whole text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.col(id_col).alias("_id"), text.alias("_t"), *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"_{k}") for k, p in PATTERNS.items()]
    ).where(" or ".join(f"size(_{k}) > 0" for k in PATTERNS))

    def of(kind: str, pattern: str) -> Column:
        matches = F.when(F.size(f"_{kind}") > 0, _matches(F.col("_t"), pattern, F.col(f"_{kind}")))
        return F.transform(matches, lambda x: F.struct(F.lit(kind).alias("kind"), *[x[n].alias(n) for n in ("number", "value", "gap")]))

    every = F.concat(*[F.coalesce(of(k, p), F.array()) for k, p in PATTERNS.items()])
    rows = found.select("_id", F.xxhash64("_t").alias("_text"), F.inline(every))
    return _placed(rows, "_id", "kind").where(_holds(F.col("kind"), F.col("value")))


def _terms(docs: DataFrame, found: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every term of ``docs`` with its place: _id, _text, term, start, end.  Those inside a mention are left out."""
    text, words = F.col("_t"), lambda t: F.regexp_extract_all(t, F.lit(_WORD), F.lit(0))
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_t"))
    # Lower case can be longer, so places are those of the words as written.
    rows = texts.select("_id", F.xxhash64("_t").alias("_text"), F.inline(_matches(text, _WORD, words(text), term=words(F.lower(text)))))
    placed = _placed(rows, "_id", "_text").select("_id", "_text", "term", "start", "end")
    both = placed.unionByName(found.select("_id", "_text", F.lit(None).cast("string").alias("term"), "start", "end"))
    begun = Window.partitionBy("_id", "_text").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    masked_to = F.coalesce(F.max(F.when(F.col("term").isNull(), F.col("end"))).over(begun), F.lit(0))
    return both.withColumn("masked_to", masked_to).where("term is not null and end > masked_to").drop("masked_to")


def revealing_terms(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of terms that reveal an entity which their document mentions: _id, start, end, disclosure."""
    # No term can have more texts than its entity, and a single one gives no trust.
    counted = found.groupBy("kind", "value").agg(F.count_distinct("_id").alias("n_entity"), F.count_distinct("_text").alias("texts"))
    entities = counted.where("texts > 1").drop("texts")
    # Stored, so that its size is known when documents are filtered by it.
    mentioned = stored(found.select("_id", "_text", "kind", "value").distinct().join(entities, ["kind", "value"]), "private-entities")
    ids = mentioned.select("_id")
    terms = _terms(docs.join(ids, docs[id_col] == ids["_id"], "left_semi"), found.join(ids, "_id", "left_semi"), id_col, text_col)
    terms = stored(terms, "private-terms")

    pairs = terms.select("_id", "_text", "term").distinct().join(mentioned, ["_id", "_text"])
    both = pairs.groupBy("kind", "value", "n_entity", "term").agg(F.count_distinct("_id").alias("n_both"), F.count_distinct("_text").alias("texts"))
    words = F.array_distinct(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), _BETWEEN_WORDS))
    spread = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    total = docs.agg(F.count(F.lit(1)).alias("n_documents"))
    trust = 1 - 1 / (F.col("texts") * F.col("texts"))
    share = 1 - F.log(F.col("n_term") / (F.col("n_both") * trust)) / F.log((F.col("n_documents") + 1) / F.col("n_entity"))
    scored = both.where("texts > 1").join(spread, "term").join(F.broadcast(total)).withColumn("disclosure", share)
    revealing = scored.where(F.col("disclosure") >= GENERALISE).select("kind", "value", "term", "disclosure")
    told = pairs.join(revealing, ["kind", "value", "term"]).groupBy("_id", "_text", "term").agg(F.max("disclosure").alias("disclosure"))
    return terms.join(told, ["_id", "_text", "term"]).select("_id", "start", "end", "disclosure")


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` of every document: what to mask, by kind, then start.

    A span has ``kind_no`` (its place in ``KINDS``), ``start``, ``end``, ``kind`` and
    ``label``, the text that replaces it.  Documents without any have an empty array.
    """
    found = stored(mentions(docs, id_col, text_col), "private-data")
    label = F.when(F.col("disclosure") >= REMOVE, "").otherwise("[TERM]")
    terms = revealing_terms(docs, found, id_col, text_col).select("_id", F.lit(TERM).alias("kind"), "start", "end", label.alias("label"))
    spans = found.select("_id", "kind", "start", "end", F.concat(F.lit("["), F.upper("kind"), F.lit("]")).alias("label")).union(terms)
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    by_doc = spans.groupBy("_id").agg(F.array_sort(F.collect_list(F.struct(number.alias("kind_no"), "start", "end", "kind", "label"))).alias("spans"))
    ids = docs.select(F.col(id_col).alias("_id"))
    none = F.array().cast(by_doc.schema["spans"].dataType)
    return ids.join(by_doc, "_id", "left").select(F.col("_id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all spans masked in the text.  Of overlapping spans, the first is masked whole."""
    spans = private_spans(docs, id_col, text_col).select(F.col(id_col).alias("_id"), F.array_sort(
        F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["label"].alias("label")))).alias("_spans"))
    text = F.col(text_col)
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def mask(state: Column, span: Column) -> Column:
        between = text.substr((state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        masked = F.struct(F.concat(state["done"], between, span["label"]).alias("done"), span["end"].alias("at"))
        return F.when(span["start"] >= state["at"], masked).otherwise(F.struct(state["done"].alias("done"), F.greatest(state["at"], span["end"]).alias("at")))

    rest = lambda s: F.concat(s["done"], text.substr((s["at"] + 1).cast("int"), F.length(text)))
    clean = F.when(F.size("_spans") == 0, text).otherwise(F.aggregate("_spans", start, mask, rest))
    joined = docs.join(spans.dropDuplicates(["_id"]), docs[id_col] == F.col("_id"))
    return joined.withColumn(text_col, clean).select(*[f"`{c}`" for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind, and all spans as ``kind:start:end``."""
    spans = F.col("spans")
    of = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(spans, lambda s: s["kind"] != TERM)
    return private_spans(read_table(spark, base_dir, "documents")).select(
        "doc_id", *[of(k) for k in PATTERNS], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )
