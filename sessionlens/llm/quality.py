"""Quality filter by weak supervision: noisy rules vote, their accuracies are estimated, and the
posterior probability of good text decides.

No rule is trusted by itself. Each looks at one counted property of the text and votes good, bad
or abstains. Expectation-maximisation on how often each combination of votes occurs in the whole
corpus then estimates how reliable every rule is, without labels. The number of combinations is
at most ``3 ** len(RULES)``, whatever the corpus size, so the estimation itself is a small loop over
a table that Spark has counted.

Defined results: a null or empty text has no words, all counts are 0 and it fails the base rule.
Repeated rows and repeated ids are judged row by row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..scratch import Scratch
from .words import hashes, utf8, windows

SYMBOLS = b"#*$%&|<>"
MARKS = b"!?{}[]=\\_~^@+/"
_ODD_TO_HASH = bytes.maketrans(SYMBOLS + MARKS, b"#" * len(SYMBOLS + MARKS))
_NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha() and not chr(c).isspace())
REPEAT_WINDOW = 8
RULES = ("word_length", "symbols", "letters", "plain_words", "repeated_words", "repeated_lines", "variety")
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
            "n_odd_words", "n_other_chars")
_FEATURE_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in FEATURES])


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found twice or more in the text."""
    if len(words) <= REPEAT_WINDOW or len(set(words)) == len(words):
        return 0
    found = windows(hashes(words), REPEAT_WINDOW)
    _, which, count = np.unique(found, return_inverse=True, return_counts=True)
    repeated = count[which] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(found)] += repeated
    edges[REPEAT_WINDOW:REPEAT_WINDOW + len(found)] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def _count(raw: bytes, chars: bytes) -> int:
    return len(raw) - len(raw.translate(None, chars))


def count_features(text: str | None) -> tuple[int, ...]:
    """The counted properties of one whole text, in the order of ``FEATURES``."""
    text, raw = text or "", utf8(text)
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    odd = sum(b"#" in word for word in raw.translate(_ODD_TO_HASH).split())
    return (len(words), len(text) - (len(raw) - sum(map(len, words))), _count(raw, SYMBOLS),
            len(lines) - len(set(lines)), _repeated_words(words), len(lines),
            len(set(words)), odd, _count(raw, _NO_LETTERS))


@F.arrow_udf(_FEATURE_TYPE)
def text_features(texts: pa.Array) -> pa.Array:
    """Struct of all counted properties per text."""
    rows = np.array([count_features(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(FEATURES))
    return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(FEATURES))], list(FEATURES))


def _vote(value: Column, good: Column, bad: Column) -> Column:
    """2 for good, 0 for bad, 1 to abstain (also where the value is undefined)."""
    return F.when(value.isNull(), 1).when(bad, 0).when(good, 2).otherwise(1)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.nullif(F.col(whole), F.lit(0))


def rule_votes() -> dict[str, Column]:
    """The rules: a property and the ranges in which it speaks for good or bad text."""
    length = _share("word_chars", "n_words")
    symbols, odd = _share("n_symbols", "n_words"), _share("n_odd_words", "n_words")
    repeats, lines = _share("n_repeat_words", "n_words"), _share("n_dup_lines", "n_lines")
    others, distinct = _share("n_other_chars", "word_chars"), _share("n_distinct_words", "n_words")
    return {
        "word_length": _vote(length, length.between(3, 10), (length < 2) | (length > 15)),
        "symbols": _vote(symbols, symbols <= 0.05, symbols > 0.3),
        "letters": _vote(others, others <= 0.05, others > 0.08),
        "plain_words": _vote(odd, odd <= 0.1, odd > 0.3),
        "repeated_words": _vote(repeats, repeats <= 0.05, repeats > 0.2),
        "repeated_lines": _vote(lines, lines <= 0.1, lines > 0.3),
        "variety": _vote(distinct, (distinct > 0.3) | (F.col("n_words") > 2000), distinct < 0.1),
    }


def estimate_posteriors(patterns: np.ndarray, counts: np.ndarray, prior: float = 0.9, rounds: int = 200,
                        strength: float = 0.01) -> np.ndarray:
    """Probability of good text for each vote pattern (rows of 0 bad, 1 abstain, 2 good).

    Two-class expectation-maximisation: given the class, rules vote independently with their own
    probabilities. It starts from the vote balance. ``strength`` (a share of all documents) smooths
    each rule's vote probabilities towards a rule that is right more often than wrong, which keeps
    the two classes from trading places.
    """
    total = counts.sum()
    towards = np.array([[0.6, 0.3, 0.1], [0.05, 0.25, 0.7]])  # vote probabilities of a fair rule on bad, good text
    balance = (patterns == 2).sum(1) - 3.0 * (patterns == 0).sum(1)
    good = 1 / (1 + np.exp(-balance))
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        share = (weight.sum(1) + total * strength * np.array([1 - prior, prior])) / (total * (1 + strength))
        logs = np.log(share)[:, None] + np.zeros((2, len(patterns)))
        for rule in range(patterns.shape[1]):
            seen = np.stack([np.bincount(patterns[:, rule], weight[c], 3) for c in (0, 1)])
            chance = (seen + total * strength * towards) / (seen.sum(1, keepdims=True) + total * strength)
            logs += np.log(chance)[:, patterns[:, rule]]
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return good


def judge_quality(docs: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, base verdict, posterior quality and the decision for every document.

    The base rule fails texts with fewer than 20 words or with over 30 % of their words in repeated
    eight-word windows. Returns ``id_col``, the counted properties, ``base_failed``,
    ``quality`` (posterior probability of good text) and ``kept``.
    """
    spark = docs.sparkSession
    votes = rule_votes()
    pattern = sum((votes[name] * 3 ** i for i, name in enumerate(RULES)), F.lit(0))
    counted = (docs.select(F.col(id_col), text_features(F.col(text_col)).alias("f")).select(id_col, "f.*")
               .withColumn("pattern", pattern.cast("int")))
    counted = Scratch(spark, "quality").keep(counted)
    seen = counted.groupBy("pattern").count().collect()  # at most 3 ** len(RULES) rows
    codes = np.array([r["pattern"] for r in seen], np.int64)
    split = codes[:, None] // 3 ** np.arange(len(RULES)) % 3
    good = estimate_posteriors(split, np.array([r["count"] for r in seen], float)) if len(seen) else []
    table = spark.createDataFrame([(int(c), float(g)) for c, g in zip(codes, good)], "pattern int, quality double")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (counted.join(F.broadcast(table), "pattern", "left").drop("pattern")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
