"""Learned views of search behaviour, trained and applied with Spark MLlib (distributed).

* Open prediction: for every result of every quick search, whether the user opened it, learned
  from its position in the list, the document (hashed identity and catalogue collection) and the
  time of the search; every result is scored. Sessions are split into training and held-out sets
  by a hash of the session key, so a session's results never sit on both sides.
* Query topics: normalized quick-search queries clustered (k-means on TF-IDF) by the words they
  contain and the documents opened after them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_query
from .tables import SESSION_KEY, unnest

HOLDOUT_SHARE = 0.2


def holdout_flag(share: float = HOLDOUT_SHARE) -> Column:
    """True for sessions in the held-out set: a hashed fraction of the session key below ``share``."""
    fraction = (F.abs(F.xxhash64(*[F.col(c) for c in SESSION_KEY]).cast("double")) / F.lit(2.0 ** 63))
    return fraction < F.lit(share)


def result_examples(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per quick-search result with its features and ``opened`` (a linked open names it)."""
    q = unnest(sessions, SESSION_KEY, "quick_searches", "explode", ("q",))
    rows = q.select(*SESSION_KEY, F.col("q.event_no").alias("event_no"), F.col("q.ts").alias("ts"),
                    F.size("q.results").alias("n_results"),
                    F.transform("q.doc_opens", lambda o: o["doc_id"]).alias("opened_docs"),
                    F.posexplode_outer("q.results").alias("result_no", "doc_id")).filter(F.col("doc_id").isNotNull())
    rows = rows.select(*SESSION_KEY, "event_no", "result_no", "doc_id", "n_results",
                       F.array_contains("opened_docs", F.col("doc_id")).cast("double").alias("opened"),
                       F.coalesce(F.hour("ts"), F.lit(-1)).alias("hour"),
                       F.coalesce(F.dayofweek("ts"), F.lit(0)).alias("weekday"))
    coll = catalog.select("doc_id", "collection").dropDuplicates(["doc_id"])
    return (rows.join(coll, "doc_id", "left")
            .withColumn("collection", F.coalesce("collection", F.lit("(uncatalogued)")))
            .withColumn("holdout", holdout_flag()))


def open_prediction(sessions: DataFrame, catalog: DataFrame, reg: float = 0.01, max_iter: int = 30,
                    hash_bits: int = 14) -> DataFrame:
    """Score every quick-search result with the probability of being opened.

    Returns the examples with ``score`` (probability) and ``holdout``; the model is fitted on the
    other sessions only, so held-out rows measure how well it generalizes. Categorical features
    are hashed into ``2 ** hash_bits`` slots: the gradient that each iteration aggregates has that
    many entries, so the width is kept moderate (collisions only merge rare documents). Without any
    session to learn from, scores are null.
    """
    examples = result_examples(sessions, catalog).withColumn(
        "position", F.log1p(F.col("result_no").cast("double"))).withColumn(
        "hour_s", F.col("hour").cast("string")).withColumn("weekday_s", F.col("weekday").cast("string"))
    hashed = FeatureHasher(inputCols=["doc_id", "collection", "hour_s", "weekday_s"], outputCol="cat",
                           numFeatures=1 << hash_bits)
    numeric = VectorAssembler(inputCols=["position", "n_results"], outputCol="num", handleInvalid="keep")
    features = VectorAssembler(inputCols=["cat", "num"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="opened", regParam=reg, maxIter=max_iter)
    # Materialized once: training passes and scoring read it instead of rebuilding the examples.
    prepared = Pipeline(stages=[hashed, numeric, features]).fit(examples).transform(examples).checkpoint()
    training = prepared.filter(~F.col("holdout")).select("features", "opened")
    if training.isEmpty():
        scored, score = prepared, F.lit(None).cast("double")
    else:
        scored, score = lr.fit(training).transform(prepared), vector_to_array("probability")[1]
    return scored.select(*SESSION_KEY, "event_no", "result_no", "doc_id", "collection", "opened", score.alias("score"), "holdout")


def query_documents(sessions: DataFrame, slots: int = 1 << 16) -> DataFrame:
    """Per normalized query: ``n_searches``, ``n_terms`` (distinct words and opened documents) and the ``slots`` of these terms.

    Terms are hashed to ``slots`` numbers before they are gathered, so a very popular query makes no longer row than that.
    """
    q = unnest(sessions, SESSION_KEY, "quick_searches", "explode", ("q",)).select(
        normalize_query(F.col("q.query")).alias("query"),
        F.transform("q.doc_opens", lambda o: F.concat(F.lit("doc:"), o["doc_id"])).alias("docs"))
    q = q.filter(F.col("query") != "")
    words = F.filter(F.split("query", r"[^\p{L}\p{N}_]+"), lambda w: w != "")
    terms = q.select("query", F.explode(F.concat(words, "docs")).alias("term"))
    per_slot = (terms.distinct().groupBy("query", F.pmod(F.xxhash64("term"), F.lit(slots)).cast("int").alias("slot"))
                .agg(F.count("*").alias("n")))
    searches = q.groupBy("query").agg(F.count("*").alias("n_searches"))
    bags = per_slot.groupBy("query").agg(F.collect_list("slot").alias("slots"), F.sum("n").cast("int").alias("n_terms"))
    return searches.join(bags, "query", "left").select(
        "query", "n_searches", F.coalesce("n_terms", F.lit(0)).alias("n_terms"), F.coalesce("slots", F.array().cast("array<int>")).alias("slots"))


def query_topics(sessions: DataFrame, k: int = 20, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Each normalized query with its topic (k-means cluster of L2-normalized TF-IDF vectors)."""
    docs = query_documents(sessions).checkpoint()
    if docs.isEmpty():
        return docs.select("query", F.lit(None).cast("int").alias("topic"), "n_searches", "n_terms")
    tf = HashingTF(inputCol="slots", outputCol="tf", numFeatures=1 << 16, binary=True)
    idf = IDF(inputCol="tf", outputCol="tfidf")
    norm = Normalizer(inputCol="tfidf", outputCol="features")
    km = KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed, maxIter=max_iter,
                distanceMeasure="cosine")
    model = Pipeline(stages=[tf, idf, norm, km]).fit(docs)
    return model.transform(docs).select("query", F.col("topic").cast("int"), "n_searches", "n_terms")
