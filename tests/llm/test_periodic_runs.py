"""Runs of repeated words against a search of every start and period."""

import random

from pyspark.sql import functions as F

from sessionlens.llm.periodic_runs import collapse_runs, runs_of_texts


def every_run(words):
    """All runs by comparing each word with the one a period before it."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def by_start(runs):
    return sorted(runs, key=lambda run: (run[0], run[2]))


def made_up_text(chosen):
    words = []
    while len(words) < chosen.choice([5, 40, 300]):
        piece = [chosen.choice("abcd"[:chosen.choice([1, 2, 4])]).encode() for _ in range(chosen.choice([1, 2, 3, 7, 20]))]
        words += piece * chosen.choice([1, 1, 3, 4, 5, 9]) + piece[:chosen.randrange(len(piece))]
    return words


def test_runs_equal_those_of_a_full_search():
    chosen = random.Random(3)
    for _ in range(150):
        texts = [made_up_text(chosen) for _ in range(chosen.choice([1, 3, 8]))]
        assert runs_of_texts(texts) == [by_start(every_run(words)) for words in texts]


def test_copies_and_long_uniform_texts():
    phrase = [b"w%d" % i for i in range(900)]
    texts = [phrase * 5 + [b"end"], phrase * 5 + [b"end"], [b"x"] * 200_000, [b"a", b"b"] * 50_000, phrase * 3, [], [b"x"] * 5]
    assert runs_of_texts(texts) == [[(0, 4500, 900)], [(0, 4500, 900)], [(0, 200_000, 1)], [(0, 100_000, 2)], [], [], []]
    assert runs_of_texts([]) == []


def test_collapsed_texts(spark):
    rows = [(1, "Stop  no no no no no no\tno way"), (2, None), (3, ""), (4, "ü é " * 4 + "ü x x x x x x"), (4, " \n "), (5, "a b a b a b a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("runs", F.lit("other"))
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    assert found == [(1, [(1, 7, 1)], "Stop no way"), (2, [], ""), (3, [], ""), (4, [(0, 9, 2), (9, 6, 1)], "ü é x"), (4, [], ""), (5, [], "a b a b a b a")]
    assert collapse_runs(docs.limit(0)).collect() == []
