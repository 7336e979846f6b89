"""Jobs over long texts keep a task's memory independent of the table's size."""

import datetime as dt

from pressroom.operators.ranking import text_partitions
from pressroom.plans import content, source_tree
from pressroom.sources.tables import SOURCE_FILES

DAY = dt.datetime(2026, 7, 1)


def scans_of(spark, rows):
    """Scan rows (file_id, path, raw_text, days after DAY) as a table."""
    return spark.createDataFrame([(i, path, "", text, None, None, DAY + dt.timedelta(days)) for i, path, text, days in rows], SOURCE_FILES)


def test_word_index_needs_no_table_of_all_words(spark):
    files = spark.createDataFrame([(1, "A b", "b a b")], "file_id long, title string, body string")
    index = content.inverted_index(files)
    assert "Aggregate" not in index._jdf.queryExecution().executedPlan().toString()
    assert {tuple(row) for row in index.collect()} == {("a", 1, 2, True), ("b", 1, 3, True)}


def test_more_text_gets_more_partitions(spark):
    texts = spark.range(100).selectExpr("repeat('x', 1000) AS text")
    assert text_partitions(texts, "text", size=1000) == 100
    assert text_partitions(texts.limit(0), "text") == 8


def test_history_and_changes_move_texts_in_partitions_of_a_fixed_size(spark, monkeypatch):
    monkeypatch.setattr(source_tree, "text_partitions", lambda *_: 23)
    history = source_tree.version_history(scans_of(spark, [(1, "a.md", "x\n", 0), (1, "a.md", "y\n", 1), (2, "b.md", "z\n", 0)]))
    assert history.rdd.getNumPartitions() == 23
    changed = source_tree.line_changes(history)
    assert changed.rdd.getNumPartitions() == 23
    assert [tuple(row)[:4] for row in changed.collect()] == [(1, 2, 1, 1)]


def test_scans_of_wanted_files_are_found_in_partitions_of_a_fixed_size(spark, monkeypatch):
    found_in, store = [], source_tree.stored_in_order
    monkeypatch.setattr(source_tree, "text_partitions", lambda *_: 23)
    monkeypatch.setattr(source_tree, "stored_in_order", lambda df, *rest: found_in.append(df.rdd.getNumPartitions()) or store(df, *rest))
    scans = scans_of(spark, [(1, "a.md", "x", 0), (1, "a.md", "y", 1), (2, "b.md", "z", 0)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = source_tree.version_history(scans, spark.createDataFrame([(1,)], "file_id long"))
        assert sorted((r.file_id, r.version, r.raw_text) for r in history.collect()) == [(1, 1, "x"), (1, 2, "y")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found_in == [23]
