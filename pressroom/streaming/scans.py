"""Structured Streaming over scans of the source tree.

Scans land as Parquet files in a folder.  Two jobs read them as a stream
with the declared ``source_files`` schema:

* :func:`ingest_stream` upserts every micro-batch into the current-files
  table.  The merge keeps, per file id, the row with the latest scan (then
  later modification, then greater text), so it is idempotent and
  order-free: replayed batches and late rows never undo a newer version.
* :func:`scan_rate_stream` counts scanned rows per UTC hour.  State is kept
  per (hour, file id) with a 20-day watermark; each micro-batch appends the
  updated per-(hour, file) totals to a log, and the hourly report folds the
  log, taking the latest total of every (hour, file).

Both keep their progress in a checkpoint folder, so a restarted query
resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pressroom.operators.current import SOURCE_COLUMNS, latest_per_file
from pressroom.operators.versioned import VersionedTable
from pressroom.sources.tables import SOURCE_FILES, table_path
from pressroom.streaming.progress import progress_folder

__all__ = ["SOURCE_FILES", "VersionedTable"]

DEFAULT_GLOB = "source_files*.parquet"
LATENESS = "20 days"
STREAM_COLUMNS = ["file_id", "path", "raw_text", "byte_size", "modified_at", "scanned_at"]


def scan_stream(
    spark: SparkSession, folder: str, glob: str | None = DEFAULT_GLOB, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Scan files landing in ``folder`` (names matching ``glob``, if given) as a stream."""
    reader = spark.readStream.schema(SOURCE_FILES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def upsert_batch(table: VersionedTable, batch: DataFrame, note: str) -> None:
    """Fold one batch of scan rows into the stored current-files table."""
    rows = batch.select(*SOURCE_COLUMNS)
    base = table.read()
    combined = rows if base is None else base.select(*SOURCE_COLUMNS).unionByName(rows)
    table.commit(latest_per_file(combined), note)


def ingest_stream(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    table = VersionedTable(stream.sparkSession, table_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(table, batch, f"batch {batch_id}")

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_state(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    return (
        stream.withWatermark("scanned_at", lateness)
        .groupBy(F.window("scanned_at", "1 hour").alias("w"), "file_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("byte_size").alias("bytes"))
    )


def scan_rate_stream(stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("w.start").alias("window_start"), "file_id", "n_rows", "bytes", F.lit(batch_id).cast("bigint").alias("batch_id")
        ).write.mode("append").parquet(log_path)

    writer = hourly_state(stream).writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_report(log: DataFrame) -> DataFrame:
    """Fold the per-(hour, file) log: latest total per key, then per hour."""
    latest = log.groupBy("window_start", "file_id").agg(F.max_by(F.struct("n_rows", "bytes"), "batch_id").alias("t"))
    return latest.groupBy("window_start").agg(
        F.sum("t.n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("t.bytes").cast("bigint").alias("total_bytes"),
    )


def batch_hourly_report(source_files: DataFrame) -> DataFrame:
    """The same report computed in one batch over a whole scan table."""
    return source_files.groupBy(F.window("scanned_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_id").alias("n_files"),
        F.sum("byte_size").cast("bigint").alias("total_bytes"),
    )


# ---- jobs ----------------------------------------------------------------------------


def table_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scan table as a stream, whether it is one file or a folder of files."""
    return scan_stream(spark, f"{base_dir.rstrip('/')}/source_files.[p]arquet", glob=None)


def stream_scan_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the scan table of ``base_dir`` into a current-files table and return it; a rerun reads new files only."""
    run = progress_folder(spark, "stream_scan_ingest", table_path(base_dir, "source_files"))
    q = ingest_stream(table_stream(spark, base_dir), f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return VersionedTable(spark, f"{run}/table").read().select(*STREAM_COLUMNS)


def streaming_scan_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the scan table of ``base_dir`` through the hourly counter and return the report."""
    run = progress_folder(spark, "streaming_scan_rate", table_path(base_dir, "source_files"))
    q = scan_rate_stream(table_stream(spark, base_dir), f"{run}/log", f"{run}/checkpoint")
    q.awaitTermination()
    return hourly_report(spark.read.parquet(f"{run}/log"))
