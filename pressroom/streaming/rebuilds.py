"""Events that tell the site builder which content files to rebuild, from the stream of scans.

A version of a file is settled once nothing changed it for a quiet time, or if it is the
last one known.  A settled version gives an event unless it equals the settled version
before it.  Scans can arrive weeks late and in any order, so an event may still be withdrawn:
each micro-batch works out the events of the files it brings anew, from all scans of those
files.  Doing so twice changes nothing, which makes replayed batches harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pressroom.operators.versioned import VersionedTable
from pressroom.plans.source_tree import version_history
from pressroom.sources.tables import SOURCE_FILES, table_path
from pressroom.streaming.progress import progress_folder
from pressroom.streaming.scans import table_stream

QUIET = dt.timedelta(hours=24)
EVENTS = "file_id long, ready_at timestamp, path string, reason string"


def rebuild_events(history: DataFrame, quiet: dt.timedelta = QUIET) -> DataFrame:
    """One event per settled version that differs from the settled version before it.

    ``history`` comes from :func:`pressroom.plans.source_tree.version_history`.  Settled
    versions lie at least ``quiet`` apart, so the time covered bounds their number per file.
    """
    ready_at = F.col("valid_from") + F.lit(quiet)
    settled = history.where(F.col("valid_to").isNull() | (F.col("valid_to") >= ready_at)).select(
        "file_id", "version", ready_at.alias("ready_at"), "path", F.sha2(F.to_json(F.struct("path", "raw_text")), 256).alias("content")
    )
    before = F.lag("content").over(Window.partitionBy("file_id").orderBy("version"))
    return (
        settled.withColumn("before", before)
        .where("before is null or before != content")
        .select("file_id", "ready_at", "path", F.when(F.col("before").isNull(), "new").otherwise("changed").alias("reason"))
    )


def rebuild_stream(stream: DataFrame, folder: str, quiet: dt.timedelta = QUIET, available_now: bool = True) -> StreamingQuery:
    """Keep the events table at ``folder``/events up to date with a stream of scans."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select("file_id", "path", "raw_text", "modified_at", "scanned_at").write.mode("append").parquet(f"{folder}/scans")
        touched = batch.select("file_id").distinct()
        scans = spark.read.schema(SOURCE_FILES).parquet(f"{folder}/scans")
        events = rebuild_events(version_history(scans, touched), quiet)
        table = VersionedTable(spark, f"{folder}/events")
        known = table.read()
        if known is not None:
            events = events.unionByName(known.join(touched, "file_id", "left_anti"))
        table.commit(events, f"batch {batch_id}")

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_rebuild_events(spark: SparkSession, base_dir: str, quiet: dt.timedelta = QUIET) -> DataFrame:
    """Stream the scan table of ``base_dir`` into the events table and return it; a rerun reads new files only."""
    job = f"stream_rebuild_events-{quiet // dt.timedelta(microseconds=1)}"
    folder = progress_folder(spark, job, table_path(base_dir, "source_files"))
    rebuild_stream(table_stream(spark, base_dir), folder, quiet).awaitTermination()
    events = VersionedTable(spark, f"{folder}/events").read()
    return spark.createDataFrame([], EVENTS) if events is None else events
