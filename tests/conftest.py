import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("pressroom-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="pressroom-test-"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def base_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="session")
def model(base_dir):
    import pyarrow.parquet as pq

    from tests import site_model

    rows = pq.read_table(os.path.join(base_dir, "source_files.parquet")).to_pylist()
    for r in rows:
        for k in ("modified_at", "scanned_at"):
            if r[k] is not None:
                r[k] = r[k].replace(tzinfo=None)
    cur = site_model.current(rows)
    parsed = {f: site_model.parse(r["raw_text"]) for f, r in cur.items()}
    tables = {
        n: pq.read_table(os.path.join(base_dir, f"{n}.parquet")).to_pylist()
        for n in ("site_settings", "authors", "asset_files")
    }
    return {"rows": rows, "current": cur, "parsed": parsed, **tables}
