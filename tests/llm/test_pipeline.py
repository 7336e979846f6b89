"""The corpus pipeline over a small table with odd rows."""

import random
import tempfile

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string"


def made_up_documents():
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    texts += [texts[0], texts[1], texts[2] + " more", None, "", "漢字" * 50]
    return [(i, t, None if i % 9 == 0 or i > 62 else "xx", None if i % 11 == 0 else f"s{i % 3}", None, "old") for i, t in enumerate(texts)]


def test_stages_keep_columns_and_their_decisions_take_effect(spark):
    rows = made_up_documents()
    base = tempfile.mkdtemp()
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{base}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids"]
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept[0] == list(range(63))
    assert kept[1] == [i for i in range(63) if i not in (0, 1)]
    assert set(kept[2]) <= set(kept[1]) and set(kept[2]) >= set(range(3, 60))
    assert set(kept[3]) <= set(kept[2])
    final = corpus_pipeline.run(spark, base)
    assert sorted(r.doc_id for r in final.collect()) == kept[3]
    assert dict(final.dtypes)["ids"] == "array<int>"
    assert all(r.exact and r.ids and r.scores[0] > max(r.scores) - 1e-9 for r in final.collect())


def test_empty_table(spark):
    base = tempfile.mkdtemp()
    spark.createDataFrame([], SCHEMA).write.parquet(f"{base}/documents.parquet")
    assert corpus_pipeline.run(spark, base).count() == 0
