"""The corpus operators over a folder of Parquet tables: each function takes ``(spark, tables_dir)``.

They read ``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``labels`` (doc_id, toxic) whole and apply an operator with its production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..scratch import Scratch
from . import bpe, decontamination, license_scan, ngram_join, pii, quality, suffix_dedup, toxicity, url_trust, warc

VOCABULARY_FILE = "byte_bpe_50k.json"
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids that no model is fitted on; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return bpe.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, verbatim or with reordered parts."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and headers found in the documents."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data spans of every document."""
    return pii.summarize_personal_data(read_table(spark, tables_dir, "documents"))


def toxicity_lexicon(spark: SparkSession, tables_dir: str) -> list[toxicity.Entry]:
    """The lexicon learned from the labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    return toxicity.learn_lexicon(read_table(spark, tables_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and prediction for every document, and whether its label was held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_lexicon(spark, tables_dir), score_col="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with the byte-level vocabulary."""
    return bpe.round_trip_digests(read_table(spark, tables_dir, "documents"), vocabulary())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted properties, posterior quality and the decision to keep for every document."""
    judged = quality.judge_quality(read_table(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[name for name in judged.columns if name not in first])


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to allow or block, by rules and by the trust of their hosts."""
    return url_trust.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC files and read back; repeated payloads are stored once.

    Length and digest come from the payload that was read, and for revisits from their headers.
    """
    folder = f"{Scratch(spark, 'warc').root}/pages"
    pages = read_table(spark, tables_dir, "pages")
    warc.write_archives(warc.page_records(pages), folder)
    records = warc.read_archives(spark, folder)
    page_id = lambda name: F.nullif(F.regexp_replace(name, "^urn:page:", ""), F.lit("")).cast("bigint")
    return records.select(page_id(F.col("record_id")).alias("page_id"),
                          F.coalesce(F.octet_length("payload").cast("bigint"), "payload_length").alias("payload_bytes"),
                          F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type",
                          page_id(F.col("refers_to")).alias("refers_to"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a four-word shingle similarity of 85 % or more."""
    return ngram_join.group_near_copies(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document earlier documents already have, and a digest of the bytes that stay."""
    cut = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).cast("bigint").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
