"""Byte-pair encoding and decoding of whole texts, exact also for very long unbroken runs.

The vocabulary file splits a text into pieces (words, numbers, runs of marks or white space) and
merges byte pairs inside each piece. A piece of many thousand characters is slow to merge from
scratch, so it is handled by tree concatenation: its halves are encoded apart, in parallel, and only
the tokens around the join are encoded again. That window grows until its first and its last token
equal the tokens that were there; every adjacent pair of tokens is then a valid encoding of its
bytes, which makes the whole sequence the encoding of the piece.

Defined results: a null or empty text has no tokens and decodes to the empty text. The strings of
special tokens are encoded as those tokens. Decoding bytes that are no UTF-8 gives U+FFFD.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import by_portions, portions

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_PIECE = 4096


def _byte_alphabet() -> dict[str, int]:
    """The printable character that the vocabulary file writes for each byte value."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder of a byte-level vocabulary given as the JSON text of a tokenizer file."""

    def __init__(self, vocabulary: str, long_piece: int = LONG_PIECE):
        spec = json.loads(vocabulary)
        of_char = _byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(of_char[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        for i, merge in enumerate(spec["model"]["merges"]):
            joined = "".join(merge if isinstance(merge, list) else merge.split(" "))
            if spec["model"]["vocab"][joined] != 256 + i:
                raise ValueError("the vocabulary's ids do not follow the order of its merges")
        self.long_piece = long_piece
        self._text = tiktoken.Encoding("text", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self._piece = tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._special_ids = special
        self._unbroken = re.compile(rf"\S{{{long_piece}}}|\s{{{long_piece}}}")

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        if len(text) < self.long_piece or not self._unbroken.search(text):
            return self._text.encode(text, allowed_special="all")
        ids: list[int] = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self._special_ids:
                ids.append(self._special_ids[part])
                continue
            short: list[str] = []
            for piece in regex.findall(PIECES, part):
                if len(piece) < self.long_piece:
                    short.append(piece)
                    continue
                ids += (i for s in short for i in self._piece.encode_ordinary(s))
                short = []
                ids += self.encode_piece(piece)
            ids += (i for s in short for i in self._piece.encode_ordinary(s))
        return ids

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one long piece: its parts encoded in parallel, joined two by two."""
        size = max(2, self.long_piece // 2)
        parts = [piece[i:i + size] for i in range(0, len(piece), size)]
        with ThreadPoolExecutor(2) as pool:
            encoded = list(pool.map(self._piece.encode_ordinary, parts))
        while len(encoded) > 1:
            encoded = [self.join(*encoded[i:i + 2]) for i in range(0, len(encoded), 2)]
        return encoded[0]

    def join(self, left: list[int], right: list[int] | None = None) -> list[int]:
        """The encoding of two encoded texts in a row, both inside one piece."""
        if not left or not right:
            return left or right or []
        reach = 4
        while True:
            a, b = left[max(0, len(left) - reach):], right[:reach]
            new = self._merge(b"".join(map(self._piece.decode_single_token_bytes, a + b)))
            starts = len(a) == len(left) or new[0] == a[0]
            ends = len(b) == len(right) or new[-1] == b[-1]
            if starts and ends:
                return left[:len(left) - len(a)] + new + right[len(b):]
            reach *= 2

    def _merge(self, raw: bytes) -> list[int]:
        return self._piece._encode_single_piece(raw)

    def decode(self, ids: list[int]) -> str:
        """The text of a whole token sequence, special tokens included."""
        return self._text.decode(ids, errors="replace")


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def _column(docs: DataFrame, vocabulary: str, kind: T.DataType, arrow: pa.DataType,
            convert: Callable[[Codec, object], object]) -> Callable:
    """A column function that converts value by value; the vocabulary travels as a broadcast."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def apply(batch: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        return by_portions(batch, arrow, lambda values: [convert(codec, value) for value in values])

    return F.arrow_udf(apply, kind)


def read_vocabulary(path: str) -> str:
    """The JSON text of a tokenizer file on the driver's disk."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text in ``ids_col``."""
    udf = _column(docs, vocabulary, T.ArrayType(T.IntegerType()), pa.list_(pa.int32()),
                  lambda codec, text: np.array(codec.encode(text or ""), np.int32))
    return docs.withColumn(ids_col, udf(F.col(text_col)))


def decode(docs: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of every token sequence in ``text_col``; a null sequence gives the empty text."""
    udf = _column(docs, vocabulary, T.StringType(), pa.string(), lambda codec, ids: codec.decode(ids or []))
    return docs.withColumn(text_col, udf(F.col(ids_col)))


def encode_and_decode(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the token ids of every whole text, the text they decode to, and their number.

    The new columns are ``ids``, ``decoded`` and ``n_tokens``; columns of these names are replaced. Each text passes through
    Python once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [name for name in docs.columns if name not in ("ids", "decoded", "n_tokens")]
    added = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType()), T.StructField("n_tokens", T.IntegerType())]
    schema = T.StructType([*docs.select(kept).schema, *added])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for part in (part for batch in batches for part in portions(batch, text_col)):
            ids = [np.array(codec.encode(text or ""), np.int32) for text in part.column(text_col).to_pylist()]
            decoded = pa.array((codec.decode(found.tolist()) for found in ids), pa.string())
            yield pa.RecordBatch.from_arrays([*part.select(kept).columns, pa.array(ids, pa.list_(pa.int32())), decoded,
                                              pa.array(map(len, ids), pa.int32())], names=schema.names)

    return docs.mapInArrow(rows, schema)


def _digests(codec: Codec, text: str | None) -> dict:
    ids = codec.encode(text or "")
    return {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            "decoded_sha256": hashlib.sha256(codec.decode(ids).encode("utf-8")).hexdigest()}


def round_trip_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text and keep the token count and digests of both results.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit integers)
    and ``decoded_sha256`` (the decoded text in UTF-8). Neither ids nor texts leave the task.
    """
    names = ("n_tokens", "ids_sha256", "decoded_sha256")
    kinds, arrow = (T.LongType(), T.StringType(), T.StringType()), (pa.int64(), pa.string(), pa.string())
    udf = _column(docs, vocabulary, T.StructType([T.StructField(*f) for f in zip(names, kinds)]),
                  pa.struct(list(zip(names, arrow))), _digests)
    return docs.select(F.col(id_col), udf(F.col(text_col)).alias("r")).select(id_col, "r.*")
