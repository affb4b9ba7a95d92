"""From raw documents to token sequences: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. Stages see all documents that the ones before
them kept, and return the columns of ``documents``; the last one adds the token ids. :func:`run` writes each result as
Parquet to the cluster's shared folder and reads it back, so a lost executor never repeats an earlier stage.

Stages that call Python bound the session's Arrow batches by bytes (``BATCH_BYTES``) unless the session has set a bound: a
batch of 10,000 long texts would otherwise stand in memory several times, in Spark and in Python.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import bpe, decontamination, ngram_join, pii, toxicity
from sessionlens.llm.queries import held_out, read_table, vocabulary
from sessionlens.scratch import Scratch

BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def in_small_batches(stage: Callable) -> Callable:
    """The stage, with Arrow batches bounded by bytes from then on."""
    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        if BATCH_LIMIT not in spark.conf.getAll:
            spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
        return stage(spark, docs, tables_dir)

    return bounded


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that are more likely toxic than not."""
    labels = read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    lexicon = toxicity.learn_lexicon(docs, labels)
    return docs.filter(toxicity.scorer(lexicon)(F.col("text")) < 0.5)


@in_small_batches
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Copies here share 80 % or more of their five-word shingles.
    """
    return ngram_join.one_per_group(docs, ngram_join.Similarity(words=5, percent=80))


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that contain benchmark items."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


@in_small_batches
def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text, the text that they decode to, and their number."""
    return bpe.encode_and_decode(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    scratch, docs = Scratch(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        before, docs = docs, scratch.keep(stage(spark, docs, tables_dir))
        scratch.drop(before)
    return docs
