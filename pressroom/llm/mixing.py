"""Mix sources to target weights.

Every document gets a hash-random key, which orders its source's documents the
same way on each run.  Key ranges of equal width split each source, so that a
source holding much of the corpus is sorted and summed by many tasks.  The
running total of words, first over ranges and then inside them, tells where to
cut a source at its budget.  A source with a larger budget than it has words is
repeated: whole passes first, then the part up to the cut.

A null text has no words.  Documents without words are taken once for each pass
that reaches them.  A null source is a source of its own, last in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.llm.tables import read_table
from pressroom.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Words to take from each source (``_source``, ``source_size``): adds ``target``.

    All sources together get as many words as there are.  Each gets a share by its
    weight, but at most ``max_epochs`` times its size; what is above is shared among
    the others by weight.  So target = min(cap, level * weight) for one level, found
    from running sums over the sources in the order in which they reach their caps.
    The windows run over one row per source.
    """
    order = Window.orderBy(F.col("_source").asc_nulls_last())
    by_cap = Window.orderBy("_full", "_position")
    everything = Window.partitionBy()
    above = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    position = F.row_number().over(order)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(position - 1, F.lit(len(weights))) + 1)
    cap = F.col("source_size").cast("double") * max_epochs
    levels = (
        sources.withColumns({"_position": position, "_weight": weight, "_cap": cap})
        .withColumn("_full", F.col("_cap") / F.col("_weight"))
        .withColumns({
            "_total": F.sum("source_size").over(everything).cast("double"),
            "_used": F.coalesce(F.sum("_cap").over(before), F.lit(0.0)),
            "_open": F.sum("_weight").over(above),
        })
        # The level if this source and all later ones stay below their caps.
        .withColumn("_level", (F.col("_total") - F.col("_used")) / F.col("_open"))
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(everything))
    )
    target = F.least("_cap", F.col("_level") * F.col("_weight"))
    return levels.select("_source", "source_size", F.coalesce(target, "_cap").alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target`` (words wanted of
    the source), ``passes`` (times the document is taken) and ``taken`` (words taken).
    ``weights`` repeat over the sources in code-point order.  A document at the cut
    is taken if over half of it lies before the cut, so a source misses its target by
    half a document at most.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("_id"),
            F.col(source_col).alias("_source"),
            word_count(F.col(text_col)).alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1).alias("_key"),
        ),
        "mixing",
    )
    # As many ranges as rows to a range, so neither of the two sums has a long way to run.
    ranges = isqrt(sized.count()) + 1
    sized = sized.withColumn("_range", F.expr(f"int(_key div {(1 << 63) // ranges + 1})"))

    parts = sized.groupBy("_source", "_range").agg(F.sum("size").alias("_words"))
    targets = source_targets(parts.groupBy("_source").agg(F.sum("_words").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("_source").alias("_s"), F.col("_range").alias("_r"), F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset")
    )
    offsets = offsets.join(targets, offsets["_s"].eqNullSafe(targets["_source"])).drop("_source")

    inside = Window.partitionBy("_source", "_range").orderBy("_key", "_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = sized.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    rows = rows.join(offsets, rows["_source"].eqNullSafe(F.col("_s")) & (rows["_range"] == F.col("_r")))
    size, target = F.col("source_size"), F.col("target")
    full = F.when(size > 0, F.floor(target / size)).otherwise(1)
    middle = F.col("_offset") + F.col("_inside") + F.col("size") / 2
    passes = (full + F.when(middle < target - full * size, 1).otherwise(0)).cast("int")
    return rows.select(
        F.col("_id").alias(id_col), "size", "source_size", "target", passes.alias("passes"), (F.col("size") * passes).alias("taken")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once, or repeated."""
    plan = mix_sources(docs, id_col=id_col, **options).where("passes > 0")
    times = plan.select(F.col(id_col).alias("_mixed"), F.explode(F.sequence(F.lit(1), "passes")).alias("_pass"))
    return docs.join(times, docs[id_col] == F.col("_mixed")).select(*[docs[f"`{c}`"] for c in docs.columns])


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents at the default weights."""
    return mix_sources(read_table(spark, base_dir, "documents"))
