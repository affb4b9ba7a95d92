"""Document relations agree with brute force over the session-document incidence."""

import itertools
import os

import numpy as np
import pytest
from sessionlens.operators.components import connected_components
from sessionlens.operators.parse import build_sessions, parse_records
from sessionlens.sources.log_files import read_session_logs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def nested(request, spark, data_dir):
    df = build_sessions(parse_records(read_session_logs(spark, os.path.join(data_dir, request.param,
                                                                            "log_files.parquet"))))
    return df.cache()


def _pair_counts(by_session):
    counts = {}
    for docs in by_session.values():
        for a, b in itertools.combinations(sorted(docs), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


def test_components_of_a_long_chain(spark):
    chain = spark.range(3_000).selectExpr("id AS src", "id + 1 AS dst")
    odd = spark.createDataFrame([(9_000, 9_000), (None, 5), (9_002, 9_001), (9_001, 9_002)], "src bigint, dst bigint")
    got = dict(map(tuple, connected_components(chain.union(odd)).collect()))
    assert got == dict.fromkeys(range(3_001), 0) | {9_001: 9_001, 9_002: 9_001}
    assert connected_components(odd.limit(0)).count() == 0
