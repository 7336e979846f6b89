"""When and how intensively each part of the site is edited."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.operators.ranking import join_spread
from pressroom.sources import SiteTables

SESSION_GAP = dt.timedelta(hours=24)

# The same report for the default gap, as plain SQL over a view named source_files (DuckDB dialect).
EDITING_SESSIONS_SQL = """
WITH edits AS (SELECT DISTINCT dir, file_id, modified_at FROM source_files WHERE modified_at IS NOT NULL),
     starts AS (
         SELECT *, coalesce(modified_at - lag(modified_at) OVER w > INTERVAL 24 HOURS, true) AS starts
         FROM edits WINDOW w AS (PARTITION BY dir ORDER BY modified_at, file_id)),
     numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY dir ORDER BY modified_at, file_id) AS session FROM starts)
SELECT dir, min(modified_at) AT TIME ZONE 'UTC' AS started_at, max(modified_at) AT TIME ZONE 'UTC' AS ended_at,
       count(*)::BIGINT AS n_edits, count(DISTINCT file_id)::BIGINT AS n_files
FROM numbered GROUP BY dir, session
"""


def sessions(source_files: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Bursts of edits in each folder: each edit follows the one before by at most ``gap``.

    Time is cut into spans just over ``gap`` long, so edits of one span are always of one
    session.  Only the spans, a bounded number for each folder, are put in order.  However
    many edits a folder has, they are merely counted.
    """
    micros = int(gap / dt.timedelta(microseconds=1))
    at = F.unix_micros("modified_at")
    edits = source_files.where("modified_at is not null").select("dir", "file_id", "modified_at").distinct()
    by_file = (
        edits.withColumn("span", at - F.pmod(at, F.lit(micros + 1)))
        .groupBy("dir", "span", "file_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("modified_at").alias("first"), F.max("modified_at").alias("last"))
    )
    spans = by_file.groupBy("dir", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("dir").orderBy("span")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = spans.withColumn("starts", F.coalesce(pause > micros, F.lit(True)).cast("int")).select(
        "dir", "span", F.sum("starts").over(in_order).alias("session")
    )
    return (
        join_spread(by_file, numbered, ["dir", "span"])
        .groupBy("dir", "session", "file_id")
        .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("dir", "session")
        .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n_edits"), F.count(F.lit(1)).alias("n_files"))
        .drop("session")
    )


def editing_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions(SiteTables(spark, base_dir).source_files)
