"""Rankings that need their rows stored, and streams that resume over tables of several files."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from pressroom.operators.ranking import rank_within
from pressroom.sources.tables import read_table
from pressroom.streaming import progress, scans


def test_ranks_match_row_number_without_exchange_reuse(spark):
    rows = spark.range(120_000).select(
        (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("o"), "id", F.sha2(F.col("id").cast("string"), 256).alias("payload")
    )
    expected = F.row_number().over(Window.partitionBy("g").orderBy("o", "id"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        ranked = rank_within(rows, ["g"], [F.col("o"), F.col("id")], partitions=9)
        checked = ranked.withColumn("expected", expected)
        assert checked.count() == 120_000 and checked.where("rank != expected").count() == 0
    spark.conf.unset("spark.sql.exchange.reuse")


def test_streams_read_several_files_and_resume(spark):
    source = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "source_files")
    base = tempfile.mkdtemp()
    source.repartition(3).write.parquet(f"{base}/source_files.parquet")
    wanted = sorted(scans.batch_hourly_report(source).collect())
    for _ in range(2):
        assert sorted(scans.streaming_scan_rate(spark, base).collect()) == wanted
        assert scans.stream_scan_ingest(spark, base).count() == source.select("file_id").distinct().count()


def test_streams_continue_with_new_files_and_restart_after_removals(spark):
    source = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "source_files")
    base = tempfile.mkdtemp()
    path = f"{base}/source_files.parquet"
    early, late = source.where("scanned_at < '2026-07-18'"), source.where("scanned_at >= '2026-07-18'")
    early.coalesce(1).write.parquet(path)
    assert sorted(scans.streaming_scan_rate(spark, base).collect()) == sorted(scans.batch_hourly_report(early).collect())
    first = progress.progress_folder(spark, "streaming_scan_rate", path)
    [old_file] = [name for name in os.listdir(path) if name.endswith(".parquet")]

    late.coalesce(1).write.mode("append").parquet(path)
    assert sorted(scans.streaming_scan_rate(spark, base).collect()) == sorted(scans.batch_hourly_report(source).collect())
    assert progress.progress_folder(spark, "streaming_scan_rate", path) == first
    # The second run added only the new file's rows to the log.
    log = spark.read.parquet(f"{first}/log")
    assert log.where("batch_id = 0").agg(F.sum("n_rows")).first()[0] == early.count()
    assert log.where("batch_id > 0").agg(F.min("window_start") >= F.lit("2026-07-18").cast("timestamp")).first()[0]

    os.remove(f"{path}/{old_file}")
    assert sorted(scans.streaming_scan_rate(spark, base).collect()) == sorted(scans.batch_hourly_report(late).collect())
    assert progress.progress_folder(spark, "streaming_scan_rate", path) != first
