"""Skew-safe ranking and top-k.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a
group to one task, and without ``partitionBy`` sends the whole table to one
task.  These helpers give the same numbers while spreading the work:

* :func:`rank_within` range-partitions on (group, order) so a hot group is
  split across many tasks, numbers rows inside each sorted partition with
  ``monotonically_increasing_id`` and adds the count of the group's rows in
  earlier partitions (a small per-partition summary table).  The numbered rows
  are stored first: a second evaluation could draw other range boundaries, and
  the summary would then belong to other partitions.
* :func:`top_k` pre-selects k rows per (group, salt) before the final
  per-group selection, so no task ever sorts more than k x salts rows of
  one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressroom.session import stored

PARTITION_BYTES = 32 << 20
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def text_partitions(df: DataFrame, text_col: str, size: int = PARTITION_BYTES) -> int:
    """So many partitions that each gets about ``size`` bytes of ``text_col``, but not fewer than usual."""
    total = df.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    return max(_partitions(df), -(-total // size))


def stored_in_order(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Store the rows sorted by group and ``order`` in range partitions, each with a unique number ``_row``."""
    n = partitions or _partitions(df)
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    s = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    return stored(s, "ranking")


def number_within(rows: DataFrame, group_cols: Sequence[str], name: str = "rank") -> DataFrame:
    """Add the 1-based position ``name`` of each row within its group to rows of :func:`stored_in_order`.

    Rows are joined to a summary that can be as long as the table.  Select few columns first,
    and fetch wide ones by ``_row`` once it is known which rows need them.
    """
    s = rows.withColumn("_pid", F.shiftright("_row", _LOCAL_BITS)).withColumn("_idx", F.col("_row").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    # One row per (partition, group): how many rows and where the group starts.
    summary = s.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary = summary.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = s.join(summary, ["_pid", *group_cols], "inner") if group_cols else s.join(summary, "_pid")
    return joined.withColumn(name, (F.col("_idx") - F.col("_first") + F.col("_before") + 1).cast("bigint")).drop(
        "_pid", "_idx", "_first", "_before"
    )


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position ``name`` of each row within its group in ``order``.

    ``order`` must be a total order inside each group (end it with a unique
    key) for the numbers to be deterministic.  With no ``group_cols`` the
    position is global.
    """
    return number_within(stored_in_order(df, group_cols, order, partitions), group_cols, name).drop("_row")


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
    salt_col: Column | None = None,
    salts: int = 32,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based rank.

    A first pass keeps k rows per (group, salt); the salt spreads one hot
    group over ``salts`` tasks.  ``salt_col`` should be a well spread
    column (defaults to a hash of all columns).
    """
    salt = F.pmod(salt_col if salt_col is not None else F.xxhash64(*df.columns), F.lit(salts))
    pre = Window.partitionBy(*[F.col(c) for c in group_cols], F.col("_salt")).orderBy(*order)
    first = df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(pre)).where(F.col("_r") <= k)
    final = Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy(*order)
    return (
        first.drop("_r", "_salt")
        .withColumn(name, F.row_number().over(final))
        .where(F.col(name) <= k)
        .withColumn(name, F.col(name).cast("int"))
    )


def join_spread(many: DataFrame, one: DataFrame, keys: Sequence[str], how: str = "inner", salts: int = 16) -> DataFrame:
    """Join ``many`` rows to the ``one`` row of their key, with each key's rows spread over ``salts`` tasks.

    For small ``one`` rows and keys that may hold a large share of ``many``.
    """
    spread = many.withColumn("_salt", F.pmod(F.xxhash64(*[c for c, t in many.dtypes if not t.startswith("map")]), F.lit(salts)))
    copies = one.withColumn("_salt", F.explode(F.array(*[F.lit(i).cast("bigint") for i in range(salts)])))
    return spread.join(copies, [*keys, "_salt"], how).drop("_salt")
