"""Column expressions for text: legacy charset decoding, line trimming and query normalization."""

from __future__ import annotations

import unicodedata

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Characters that Java's String.trim strips from both ends: every code point up to U+0020.
_EDGE_CONTROL = "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z"

# Bytes 0x80-0xFF as ISO-8859-1 characters, and the Windows-1251 characters they stand for.
# The target side is built from Python's standard cp1251 codec; byte 0x98 has no character
# in that charset and becomes U+FFFD.
_HIGH_LATIN1 = bytes(range(0x80, 0x100)).decode("latin-1")
_HIGH_CP1251 = bytes(range(0x80, 0x100)).decode("cp1251", errors="replace")

# Cyrillic letters that look like Latin ones, each followed by its Latin look-alike:
# upper case А В Е К М Н О Р С Т Х, then lower case а е о р с у х.
LOOKALIKE_CYRILLIC = "АВЕКМНОРСТХаеорсух"
LOOKALIKE_LATIN = "ABEKMHOPCTXaeopcyx"


def decode_windows_1251(content: Column) -> Column:
    """Decode Windows-1251 bytes to a string, byte 0x98 as U+FFFD.

    Every byte maps to one character, so the bytes are read as ISO-8859-1 (a charset Spark
    always accepts) and the 128 high characters are translated to their Windows-1251 meaning.
    The whole expression stays in the JVM.
    """
    return F.translate(F.decode(content, "ISO-8859-1"), _HIGH_LATIN1, _HIGH_CP1251)


def java_trim(s: Column) -> Column:
    """Strip characters up to U+0020 (spaces, tabs, CR, other controls) from both ends."""
    return F.regexp_replace(s, F.lit(_EDGE_CONTROL), F.lit(""))


def is_blank(s: Column) -> Column:
    """True when the text holds no character above U+0020."""
    return ~s.rlike("[^\\x00-\\x20]")


def whitespace_tokens(s: Column, limit: int = -1) -> Column:
    """Split trimmed text on runs of whitespace (space, tab, CR, LF, VT, FF)."""
    return F.split(s, "\\s+", limit)


def _normalized(query: str | None) -> str | None:
    return None if query is None else " ".join(unicodedata.normalize("NFKC", query).lower().split())


@F.pandas_udf(StringType())
def _normalize_query_batch(s: pd.Series) -> pd.Series:
    return s.map(_normalized)


def normalize_query(q: Column) -> Column:
    """Normalize a free-text query: NFKC, lower case, trimmed, whitespace runs collapsed to one space.

    Spark has no Unicode normalization function, so this small per-value step runs in an
    Arrow-batched pandas UDF over the query column only.
    """
    return _normalize_query_batch(q)


def canonical_doc_id(v: Column) -> Column:
    """Trim a card value and replace Cyrillic look-alike letters by their Latin twins."""
    return F.translate(java_trim(v), LOOKALIKE_CYRILLIC, LOOKALIKE_LATIN)


@F.arrow_udf(ArrayType(StringType()))
def normalize_query_lists(queries: pa.Array) -> pa.Array:
    """:func:`normalize_query` for every text of an array column, which keeps the order within the row."""
    return pa.array([None if row is None else list(map(_normalized, row)) for row in queries.to_pylist()], pa.list_(pa.string()))
