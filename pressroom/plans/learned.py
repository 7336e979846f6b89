"""Jobs that learn from the site's own content: categories, tags, topics and related posts.

All of them fit Spark ML models or count statistics with DataFrame
aggregations, so training is one or a few distributed passes and the only
thing that reaches the driver is the fitted model, whose size is fixed by its
parameters (features x labels or clusters), never by the number of files.

* :func:`category_model` - multinomial naive Bayes over hashed body words.
* :func:`tag_suggestions` - one logistic regression, pooled over all tags,
  that ranks candidate tags from body and tag statistics.
* :func:`related_posts` - posts projected into a latent semantic space (the
  leading singular vectors of their TF-IDF vectors), where every post is compared
  with every other by cosine similarity.
* :func:`topics` - k-means in the same latent space, each topic named by the
  words that set its files apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, PCA, HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.text import fold_term, trim_ws, words
from pressroom.operators.ranking import join_spread, rank_within, top_k
from pressroom.plans.posts import posts_of
from pressroom.session import checkpointed, stored
from pressroom.sources import SiteTables

HASH_FEATURES = 1 << 16
SUGGESTED_TAGS = 3
TOPIC_TERMS = 8
TOPICS = 20
# Words are hashed to features, and each feature to a few places of a file's sketch.
SKETCH_FEATURES = 1 << 20
SKETCH_PLACES = 4
SKETCH_SIZE = 256
SKETCH_FILES = 128
LSI_DIMENSIONS = 32
RELATED_POSTS = 10
# Vectors that are compared with as many others at a time.
BLOCK_VECTORS = 2048
SEED = 17


def _is_training(file_id: Column) -> Column:
    return (file_id % 2) == 0


# ---- category classifier ------------------------------------------------------------


def first_category(c: str | Column = "categories") -> Column:
    """The first category, trimmed and lower-cased; null when absent or blank."""
    label = F.lower(trim_ws(F.try_element_at(F.col(c) if isinstance(c, str) else c, F.lit(1))))
    return F.when(label != "", label)


def category_model(parsed: DataFrame) -> DataFrame:
    """Predicted first category for every file with usable front matter.

    Trains on labelled files with even ``file_id``; the label set is the
    training labels, so a prediction is always one of them.
    """
    ok = checkpointed(
        parsed.where(F.col("status") == "ok").select("file_id", first_category().alias("label"), words("body").alias("w"))
    )
    tf = HashingTF(inputCol="w", outputCol="features", numFeatures=HASH_FEATURES)
    featured = tf.transform(ok)
    train = featured.where(F.col("label").isNotNull() & _is_training(F.col("file_id")))
    indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="frequencyDesc").fit(train)
    nb = NaiveBayes(featuresCol="features", labelCol="y", modelType="multinomial", smoothing=1.0)
    model = nb.fit(indexer.transform(train))
    scored = model.transform(featured)
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels).transform(scored)
    return named.select(
        "file_id",
        "predicted",
        F.array_max(vector_to_array("probability")).alias("probability"),
        F.col("label").isNotNull().alias("labelled"),
    )


def category_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_model(SiteTables(spark, base_dir).parsed)


# ---- tag suggestion -----------------------------------------------------------------


def file_tags(published: DataFrame) -> DataFrame:
    """Distinct (file_id, tag) pairs of folded, non-empty tags."""
    return (
        published.select("file_id", F.explode(F.array_distinct(F.transform("tags", fold_term))).alias("tag"))
        .where(F.col("tag") != "")
        .distinct()
    )


def tag_suggestions(published: DataFrame, k: int = SUGGESTED_TAGS) -> DataFrame:
    """Up to ``k`` suggested tags per scored file, with a probability and rank.

    Files with tags are split by ``file_id``: even ones train, odd ones are
    scored.  A file's candidate tags are the training tags its body contains
    as words plus the ``k`` most common training tags.  One logistic
    regression, pooled over all tags, learns from the training files'
    candidates whether a candidate is one of the file's tags, from: whether
    and how often the body contains it, how rare the word is across bodies
    and how common the tag is on other files (the file's own tag is left
    out of that count).  Pooling lets rare tags borrow strength from common
    ones, and the model has a handful of weights whatever the data size.

    When bodies say nothing about tags, such a ranker only adds noise to
    the ordering by frequency, so the job first compares the two on held-out
    training files and keeps the ranker only when it recovers more true
    tags; otherwise the score is the tag's share of training files.
    """
    spark = published.sparkSession
    # Read many times below; without the copy, every pass would parse all files again.
    published = stored(published.select("file_id", "tags", "body"), "tag-texts")
    labelled = stored(file_tags(published), "file-tags")
    tagged_ids = labelled.select("file_id").distinct()
    train_tags = labelled.where(_is_training(F.col("file_id")))
    # Stored, so that its size is known when bodies are filtered by it.
    freq = stored(train_tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n_tag")), "tag-counts")
    # The k most common training tags: k values, read once and given to every file as literals.
    common = [r["tag"] for r in freq.orderBy(F.col("n_tag").desc(), F.col("tag").asc()).limit(k).collect()]
    if not common:
        return spark.createDataFrame([], "file_id bigint, tag string, score double, rank int")
    occurrences = stored(
        published.join(tagged_ids, "file_id", "left_semi")
        .select("file_id", F.explode(words("body")).alias("word"))
        .join(freq.select(F.col("tag").alias("word")), "word", "left_semi")
        .groupBy("file_id", "word")
        .agg(F.count(F.lit(1)).alias("tf")),
        "tag-words",
    )
    n_docs = F.lit(float(tagged_ids.count()))
    spread = occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    in_body = (
        occurrences.join(spread, "word")
        .select("file_id", F.col("word").alias("tag"), "tf", "df")
    )
    fallback = tagged_ids.select("file_id", F.explode(F.array(*[F.lit(t) for t in common])).alias("tag"))
    candidates = (
        in_body.unionByName(fallback, allowMissingColumns=True)
        .groupBy("file_id", "tag")
        .agg(F.max("tf").alias("tf"), F.max("df").alias("df"))
        .join(freq, "tag")
        .join(labelled.withColumn("y", F.lit(1.0)), ["file_id", "tag"], "left")
        .fillna(0.0, ["y"])
    )
    training = _is_training(F.col("file_id"))
    present = F.col("tf").isNotNull().cast("double")
    rarity = F.when(F.col("df").isNotNull(), F.log((n_docs + 1.0) / (F.col("df") + 1.0))).otherwise(F.lit(0.0))
    base = checkpointed(
        candidates.select("file_id", "tag", "y", "n_tag", present.alias("present"), "tf", rarity.alias("rarity"))
    )

    def features(fitting: Column) -> Column:
        # Tag frequency on other fitting files: the file's own label is left out.
        others = F.col("n_tag") - F.when(fitting, F.col("y")).otherwise(F.lit(0.0))
        return array_to_vector(
            F.array(
                F.col("present"),
                F.log1p(F.coalesce(F.col("tf"), F.lit(0))),
                F.col("rarity"),
                F.log1p(others),
                F.col("present") * F.log1p(others),
            )
        )

    def ranker(fitting: Column, scoring: Column) -> DataFrame:
        featured = base.withColumn("features", features(fitting))
        model = LogisticRegression(featuresCol="features", labelCol="y", regParam=1e-3, maxIter=50).fit(
            featured.where(fitting)
        )
        return model.transform(featured.where(scoring)).select(
            "file_id", "tag", "y", vector_to_array("probability")[1].alias("score")
        )

    def frequency(n_fit: int, scoring: Column) -> DataFrame:
        return base.where(scoring).select("file_id", "tag", "y", (F.col("n_tag") / F.lit(float(n_fit))).alias("score"))

    def recall(scored: DataFrame) -> float:
        top = top_k(scored, ["file_id"], [F.col("score").desc(), F.col("tag").asc()], k, salt_col=F.xxhash64("tag"))
        return top.agg(F.sum("y")).first()[0] or 0.0

    # Choose between the ranker and plain tag frequency on held-out training files
    # (file_id = 2 mod 4), fitting on the other half (0 mod 4); ties keep frequency.
    # Tag frequencies for this check come from the fitting half only.
    fit_half, held_out = (F.col("file_id") % 4) == 0, (F.col("file_id") % 4) == 2
    half_freq = train_tags.where(fit_half).groupBy("tag").agg(F.count(F.lit(1)).alias("n_half"))
    n_half = tagged_ids.where(fit_half).count()
    n_train = tagged_ids.where(training).count()
    use_ranker = False
    if n_half and tagged_ids.where(held_out).count():
        full = base
        base = base.drop("n_tag").join(half_freq.withColumnRenamed("n_half", "n_tag"), "tag")
        use_ranker = recall(ranker(fit_half, held_out)) > recall(frequency(n_half, held_out))
        base = full
    scored = ranker(training, ~training) if use_ranker else frequency(n_train, ~training)
    ranked = top_k(scored, ["file_id"], [F.col("score").desc(), F.col("tag").asc()], k, salt_col=F.xxhash64("tag"))
    return ranked.select("file_id", "tag", "score", "rank")


def tag_suggestion(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_suggestions(SiteTables(spark, base_dir).published)


# ---- topic clusters -----------------------------------------------------------------


def sketches(docs: DataFrame) -> DataFrame:
    """Unit TF-IDF vectors ``x`` of ``docs`` (columns ``file_id``, word array ``w``), sketched in ``SKETCH_SIZE`` numbers each.

    Every word counts.  Each one adds its weight, with a sign, to a few places that its
    hash chooses, which keeps the vectors' inner products up to a small random error.
    A weight is tf * (1 + idf), so a word that all files share still counts.
    """
    counted = HashingTF(inputCol="w", outputCol="tf", numFeatures=SKETCH_FEATURES).transform(docs)
    weighted = IDF(inputCol="tf", outputCol="tfidf").fit(counted).transform(counted)
    factors = np.random.default_rng(SEED).integers(1 << 63, size=(2, SKETCH_PLACES), dtype=np.uint64) | np.uint64(1)
    size = SKETCH_SIZE

    def sketched(words: pd.Series, weights: pd.Series) -> np.ndarray:
        row = np.repeat(np.arange(len(words)), [len(w) for w in words])
        mixed = np.concatenate([*words, []]).astype(np.uint64)[:, None] * factors[0] + factors[1]
        place = row[:, None] * size + (mixed >> np.uint64(40)).astype(np.int64) % size
        sign = 1.0 - 2.0 * (mixed >> np.uint64(63)).astype(np.float64)
        sums = np.bincount(place.ravel(), (sign * np.concatenate([*weights, []])[:, None]).ravel(), len(words) * size)
        sums = sums.reshape(len(words), size)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        return sums / np.where(length > 0, length, 1.0)

    @F.pandas_udf("array<double>")
    def sketch(words: pd.Series, weights: pd.Series) -> pd.Series:
        # A few files at a time: each of their words takes some hundred bytes.
        parts = [slice(at, at + SKETCH_FILES) for at in range(0, len(words), SKETCH_FILES)]
        return pd.Series([row for part in parts for row in sketched(words.iloc[part], weights.iloc[part])], dtype=object)

    tf, tfidf = F.unwrap_udt("tf"), F.unwrap_udt("tfidf")
    weights = F.zip_with(tf["values"], tfidf["values"], lambda a, b: a + b)
    return weighted.select("file_id", sketch(tf["indices"], weights).alias("x"))


def _unit(v: Column) -> Column:
    """``v`` scaled to length 1; a zero vector stays zero."""
    length = F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))
    return F.transform(v, lambda x: F.coalesce(F.try_divide(x, length), F.lit(0.0)))


def latent_space(docs: DataFrame, dims: int = LSI_DIMENSIONS) -> DataFrame:
    """Unit vectors ``v`` of ``docs`` in a latent semantic space of ``dims`` dimensions.

    The space is spanned by the leading singular vectors of the sketched TF-IDF vectors.
    PCA finds them without moving the origin because it also sees each vector's negative.
    Only a matrix of ``SKETCH_SIZE`` squared numbers reaches the driver.
    """
    x = checkpointed(sketches(docs))
    both = x.select("x").unionAll(x.select(F.transform("x", lambda value: -value)))
    model = PCA(k=dims, inputCol="p", outputCol="z").fit(both.select(array_to_vector("x").alias("p")))
    projected = model.transform(x.select("file_id", array_to_vector("x").alias("p")))
    return projected.select("file_id", vector_to_array("z").alias("z")).select("file_id", _unit(F.col("z")).alias("v"))


def topics(published: DataFrame, k: int = TOPICS) -> DataFrame:
    """Topic of every published file with a non-empty body, with the topic's top terms.

    Files are clustered with k-means in the latent semantic space into at most ``k``
    topics.  A topic's terms are the words that many of its files hold and few others do.
    """
    docs = checkpointed(published.select("file_id", "path", words("body").alias("w")).where(F.size("w") > 0))
    found = "file_id bigint, path string, topic int, topic_terms array<string>"
    if docs.isEmpty():
        return published.sparkSession.createDataFrame([], found)
    points = checkpointed(latent_space(docs).select("file_id", array_to_vector("v").alias("p")))
    # The block solver fails when there are fewer distinct points than topics.
    model = KMeans(k=k, seed=SEED, featuresCol="p", predictionCol="topic", maxIter=30, solver="row").fit(points)
    assigned = checkpointed(docs.join(model.transform(points).select("file_id", F.col("topic").cast("int")), "file_id"))
    sizes = assigned.groupBy("topic").agg(F.count(F.lit(1)).alias("n_topic"))
    held = assigned.select("topic", F.explode(F.array_distinct("w")).alias("term")).groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n"))
    spread = held.groupBy("term").agg(F.sum("n").alias("n_all"))
    rarity = F.log((F.lit(float(docs.count())) + 1) / F.col("n_all"))
    # One row per topic, at most k, so both small tables are safe to broadcast.
    scored = held.join(spread, "term").join(F.broadcast(sizes), "topic").withColumn("score", F.col("n") / F.col("n_topic") * rarity)
    top = top_k(scored, ["topic"], [F.col("score").desc(), F.col("term").asc()], TOPIC_TERMS, salt_col=F.xxhash64("term"))
    terms = top.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term")))["term"].alias("topic_terms"))
    return assigned.join(F.broadcast(terms), "topic").select("file_id", "path", "topic", "topic_terms")


def topic_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics(SiteTables(spark, base_dir).published)


# ---- related posts in a latent semantic space -----------------------------------------


def _nearest(row: np.ndarray, similarity: np.ndarray, g2: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` most similar entries of each row; equal ones by ``g2``."""
    order = np.lexsort((g2, -similarity, row))
    row, similarity, g2 = row[order], similarity[order], g2[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], similarity[kept], g2[kept]


def near_pairs(groups: DataFrame, k: int = RELATED_POSTS + 1) -> DataFrame:
    """The ``k`` nearest of all unit vectors ``v`` for each one: ``g1``, ``g2`` and ``similarity``.

    A vector is its own neighbour.  Of equally near ones, those with smaller ``g`` count.
    All blocks of vectors meet in a grid of tasks, and each task returns at most ``k``
    neighbours for a vector.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                part = batch.iloc[at : at + BLOCK_VECTORS]
                yield pd.DataFrame({"g": [part["g"].to_numpy(np.int64).tobytes()], "v": [np.array(part["v"].tolist(), np.float64).tobytes()]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, best = None, None

        def found() -> pd.DataFrame:
            return pd.DataFrame({"g1": np.frombuffer(block, np.int64)[best[0]], "g2": best[2], "similarity": best[1]})

        for batch in batches:
            for pair in batch.itertuples(index=False):
                if pair.g1 != block:
                    if block is not None:
                        yield found()
                    block, best = pair.g1, (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
                g1, g2 = np.frombuffer(pair.g1, np.int64), np.frombuffer(pair.g2, np.int64)
                scores = np.frombuffer(pair.v1).reshape(len(g1), -1) @ np.frombuffer(pair.v2).reshape(len(g2), -1).T
                scores = np.where(g1[:, None] == g2, 1.0, np.round(np.minimum(scores, 1.0), 6) + 0.0)
                # What a row's k-th neighbour so far, or the k-th of this block, exceeds can't be among its nearest.
                floor = np.full(len(g1), -np.inf)
                full = np.bincount(best[0], minlength=len(g1)) == k
                floor[full] = best[1][np.cumsum(np.bincount(best[0], minlength=len(g1)))[full] - 1]
                if len(g2) > k and not full.all():
                    floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
                row, column = np.nonzero(scores >= floor[:, None])
                joined = (np.concatenate(x) for x in zip(best, (row, scores[row, column], g2[column])))
                best = _nearest(*joined, k)
        if block is not None:
            yield found()

    blocks = stored(groups.select("g", "v").mapInPandas(pack, "g binary, v binary"), "related-posts")
    side = int(np.ceil(np.sqrt(2 * groups.sparkSession.sparkContext.defaultParallelism)))
    left, right = (blocks.select(F.col("g").alias(f"g{i}"), F.col("v").alias(f"v{i}")).repartition(side) for i in (1, 2))
    pairs = left.hint("shuffle_replicate_nl").crossJoin(right).mapInPandas(compare, "g1 long, g2 long, similarity double")
    return top_k(pairs, ["g1"], [F.col("similarity").desc(), F.col("g2").asc()], k, salt_col=F.col("g2")).select("g1", "g2", "similarity")


def related_posts(published: DataFrame, k: int = RELATED_POSTS) -> DataFrame:
    """The ``k`` most similar other posts of each published post, by cosine in the latent space.

    Posts with the same vector form one group, so copies are compared once.  A group
    keeps a list of its ``k + 1`` nearest posts, from which each member takes its ``k``.
    """
    docs = checkpointed(posts_of(published).select("file_id", words("body").alias("w")).where(F.size("w") > 0))
    found = "file_id bigint, related_file_id bigint, similarity double, rank int"
    if docs.isEmpty():
        return published.sparkSession.createDataFrame([], found)
    unit = checkpointed(latent_space(docs).withColumn("same", F.xxhash64(F.transform("v", lambda x: F.round(x, 6)))))
    # A group goes by its first post, so equally near groups are in the order of their posts.
    groups = checkpointed(unit.groupBy("same").agg(F.min("file_id").alias("g"), F.first("v").alias("v")))
    unit = checkpointed(join_spread(unit.select("same", "file_id"), groups.select("same", "g"), ["same"]).select("g", "file_id"))
    near = near_pairs(groups, k + 1)
    heads = top_k(unit.select("g", "file_id"), ["g"], [F.col("file_id").asc()], k + 1, salt_col=F.col("file_id")).select(
        F.col("g").alias("g2"), F.col("file_id").alias("related_file_id")
    )
    order = [F.col("similarity").desc(), F.col("related_file_id").asc()]
    nearest = top_k(near.join(heads, "g2"), ["g1"], order, k + 1, salt_col=F.col("related_file_id"))
    lists = nearest.groupBy(F.col("g1").alias("g")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "related_file_id", "similarity"))).alias("near")
    )
    others = F.slice(F.filter("near", lambda post: post["related_file_id"] != F.col("file_id")), 1, k)
    ranked = join_spread(unit.select("g", "file_id"), lists, ["g"]).select("file_id", F.posexplode(others).alias("place", "post"))
    return ranked.select("file_id", "post.related_file_id", "post.similarity", (F.col("place") + 1).alias("rank"))


def related_posts_lsi(spark: SparkSession, base_dir: str) -> DataFrame:
    return related_posts(SiteTables(spark, base_dir).published)
