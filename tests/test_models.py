"""Open prediction generalizes to held-out sessions; query topics cover every query once."""

import os
import re
import unicodedata

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from sessionlens.operators import models
from sessionlens.operators.parse import build_sessions, parse_records
from sessionlens.sources.log_files import read_session_logs
from tests.log_model import sessions_of


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def nested(spark, tables):
    return build_sessions(parse_records(read_session_logs(spark, os.path.join(tables, "log_files.parquet")))).cache()


def test_open_prediction_beats_position_on_held_out_sessions(spark, tables, nested):
    catalog = spark.read.parquet(os.path.join(tables, "doc_catalog.parquet"))
    scored = models.open_prediction(nested, catalog).cache()
    model = sessions_of(os.path.join(tables, "log_files.parquet"))
    n_results = sum(len(q["results"]) for *_, m in model for q in m["quick"])
    assert scored.count() == n_results
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).isEmpty()
    held = scored.filter("holdout")
    assert 0 < held.count() < n_results
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="opened")
    auc = ev.evaluate(held)
    position_only = ev.evaluate(held.withColumn("score", -F.col("result_no").cast("double")))
    assert auc > 0.6
    assert auc > position_only


def test_query_topics_cover_each_query_once(spark, tables, nested):
    topics = models.query_topics(nested, k=5).collect()
    model = sessions_of(os.path.join(tables, "log_files.parquet"))
    norm = [" ".join(unicodedata.normalize("NFKC", q["query"]).lower().split()) for *_, m in model for q in m["quick"]]
    norm = [q for q in norm if q]
    assert sorted(r.query for r in topics) == sorted(set(norm))
    assert sum(r.n_searches for r in topics) == len(norm)
    assert {r.topic for r in topics} <= set(range(5))
    terms = {}
    for *_, m in model:
        for q in m["quick"]:
            query = " ".join(unicodedata.normalize("NFKC", q["query"]).lower().split())
            terms.setdefault(query, set(re.findall(r"\w+", query))).update("doc:" + o["doc_id"] for o in q["doc_opens"])
    assert {r.query: r.n_terms for r in topics} == {query: len(found) for query, found in terms.items() if query}


def test_no_sessions_give_no_rows(spark, tables, nested):
    catalog = spark.read.parquet(os.path.join(tables, "doc_catalog.parquet"))
    assert models.open_prediction(nested.limit(0), catalog).count() == 0
    assert models.query_topics(nested.limit(0)).count() == 0
