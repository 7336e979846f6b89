"""Where a stream keeps its progress between runs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from pressroom.operators.versioned import VersionedTable
from pressroom.session import lasting_folder


def progress_folder(spark: SparkSession, job: str, path: str) -> str:
    """The work folder of ``job`` for the files at ``path``.

    Runs over the same path share a folder, so a stream continues with the files that
    have arrived since.  Where a file of an earlier run was replaced or removed, what was
    computed from it no longer holds, and the job gets a new folder.
    """
    root = lasting_folder(spark, job, path)
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    seen = VersionedTable(spark, f"{root}/files")
    before = seen.read()
    still_holds = before is not None and not before.join(files, files.columns, "left_anti").limit(1).count()
    run = seen.latest_note() if still_holds else f"run-{uuid.uuid4().hex[:12]}"
    seen.commit(files, run)
    return f"{root}/{run}"
