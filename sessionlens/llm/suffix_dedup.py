"""Removal of long byte passages that an earlier document already has.

A byte goes if a 50-byte string that covers it also starts in a document with a smaller id. Comparing all such
strings would shuffle the corpus fifty times over, so they travel in units. Among the 24-byte strings inside each
window of 50 bytes, the one with the least hash is its anchor; successive windows with the same anchor form a unit of
about 14 windows. Anchors are long enough that common phrases seldom make one: with shorter ones, ever more units of a growing
corpus would meet by a phrase alone. Equal windows have equal anchors, wherever they are, so

* a unit that an earlier document has as a whole is covered by it;
* a unit whose anchor no other unit has is new;
* only where several different units share an anchor, which happens at the edges of repeated passages, are single windows
  compared.

Each step is a shuffle by hash, and no step gathers the places of one passage: a piece of text sends what it repeats once,
and a task sees its rows sorted and keeps one of them. Before the shuffle, rows are compared with others of the same portion of
texts. What a smaller document of the portion has too is known to be covered; such a row gets a negative key and is dealt
out evenly, so a passage that very many documents share does not lead them all to one task. Long texts are cut into pieces that overlap by 49 bytes, so each
window lies in one piece.

Defined results: null texts are empty; texts under 50 bytes and rows without an id are left whole; rows with the same id do
not count as earlier than each other; passages never cross documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..scratch import Scratch
from .words import mixed, utf8

ANCHOR = 24
ANCHOR_BITS = 48  # in shuffled rows, where zero bytes next to the document compress; anchors that meet by chance only cost comparisons
PIECE = 1 << 20
_BASE = 0xD1342543DE82EF95
_SECOND = np.uint64(0x9E3779B97F4A7C15)
_THIRD = np.uint64(0xBF58476D1CE4E5B9)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd base and of its inverse modulo 2 ** 64, for places in a piece."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate([np.ones(1, np.uint64), np.full(PIECE + 64, base, np.uint64)]).cumprod(dtype=np.uint64)
                 for base in (_BASE, inverse))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64))


def _hash_sums(piece: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`_between` reads the hash of any substring."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_values()[piece] * _powers()[0][:len(piece)])])


def _between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * _powers()[1][start] + (end - start).astype(np.uint64))


def units(piece: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, first window and end of the windows of each unit in a piece of text."""
    raw, n = piece.tobytes(), len(piece)
    eight = np.empty(n - 7, np.uint64)
    for i in range(min(8, n - 7)):
        eight[i::8] = np.frombuffer(raw, "<u8", count=(n - i) // 8, offset=i)
    hashed = eight[:-16] * np.uint64(_BASE) + eight[8:-8] * _SECOND + eight[16:] * _THIRD
    hashed ^= hashed >> np.uint64(32)
    hashed *= _SECOND  # only the choice of anchors rests on this hash, so it may be a quick one
    places = np.arange(len(hashed), dtype=np.uint64) & np.uint64(63)
    least = hashed & ~np.uint64(63) | places
    span, reach = length - ANCHOR + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    end = np.append(first[1:], len(least))
    return least[first] >> np.uint64(6), _between(_hash_sums(piece), first, end + length - 1), first, end


def _pieces(text: str | None, length: int) -> Iterator[tuple[int, np.ndarray]]:
    raw = np.frombuffer(utf8(text), np.uint8)
    for start in range(0, max(0, len(raw) - length + 1), PIECE - length + 1):
        yield start, raw[start:start + PIECE]


def _unit_rows(length: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for _, piece in _pieces(text.as_py(), length):
                    anchor, content, _, _ = units(piece, length)
                    content, first = np.unique(content, return_index=True)
                    anchor = mixed(anchor[first]) >> np.uint64(64 - ANCHOR_BITS)
                    out.append((content, anchor, np.full(len(anchor), doc, np.int64)))
                    size += len(anchor)
                if size > 200_000:
                    yield _columns(out, ["content", "anchor", "doc"])
                    out, size = [], 0
            if out:
                yield _columns(out, ["content", "anchor", "doc"])
    return rows


def _columns(parts: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows of a hash, a non-negative key (in windows the hash itself) and a document.

    The key becomes negative (``~key``) where a smaller document has the same hash.
    """
    columns = [np.concatenate(c).view(np.int64) for c in zip(*parts)]
    content, key, doc = columns[0], columns[-2].copy(), columns[-1]
    order = np.argsort(content)
    heads = np.flatnonzero(np.append(True, np.diff(content[order]) != 0)) if len(order) else order
    least = np.repeat(np.minimum.reduceat(doc[order], heads), np.diff(np.append(heads, len(order)))) if len(order) else order
    covered = order[doc[order] > least]
    key[covered] = ~key[covered]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns[:-2], key, doc)], names)


def _dealt(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Rows with equal keys in one task, sorted; those with negative keys need no company and go anywhere."""
    return (rows.repartition(F.when(F.col(key) < 0, F.xxhash64(key, "doc")).otherwise(F.col(key)))
            .sortWithinPartitions(key, *order))


def _known_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From units sorted by anchor, content and document: ``covered`` ones, which all with a negative anchor are, and the first
    of each content (not covered) where the anchor has several contents. One row is carried from batch to batch.
    """
    carried, given = None, False
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
        before = 0
        if carried is not None:
            rows, before = np.concatenate([carried, rows], axis=1), 1
        if rows.shape[1] == before:
            continue
        content, anchor, doc = rows
        n = rows.shape[1]
        other_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new = other_anchor | np.append(True, content[1:] != content[:-1])
        start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        heads = np.flatnonzero(new)
        several = np.zeros(len(heads), bool)
        same = ~other_anchor[heads[1:]]
        several[1:] |= same
        several[:-1] |= same
        covered = (doc > doc[start]) | (anchor < 0)
        check = np.zeros(n, bool)
        check[heads] = several & (anchor[heads] >= 0)
        fresh = covered | check
        if before:
            fresh[0] = check[0] and not given
        if fresh.any():
            yield pa.RecordBatch.from_arrays([pa.array(doc[fresh]), pa.array(content[fresh]), pa.array(covered[fresh])],
                                             ["doc", "content", "covered"])
        last = start[-1]
        carried = rows[:, last:last + 1]
        given = bool(check[last]) or (bool(before) and last == 0 and given)


def _windows(sums: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of single windows, which leave the highest bit free."""
    return _between(sums, at, at + length) >> np.uint64(1)


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of many hashes are in a short sorted array."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    hashes = hashes.view(np.int64)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _window_rows(length: int) -> Callable:
    """The single windows of the units listed for each document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for doc, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                wanted = np.sort(wanted.values.to_numpy(zero_copy_only=False))
                for _, piece in _pieces(text.as_py(), length):
                    _, content, first, end = units(piece, length)
                    at = _ranges(*(v[_among(content, wanted)] for v in (first, end)))
                    window = np.unique(_windows(_hash_sums(piece), at, length))
                    out.append((window, np.full(len(window), doc, np.int64)))
                    size += len(window)
                if size > 200_000:
                    yield _columns(out, ["window", "doc"])
                    out, size = [], 0
            if out:
                yield _columns(out, ["window", "doc"])
    return rows


def _ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of several half-open ranges."""
    each = end - first
    return np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(first, each)


def _covered_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From windows sorted by hash and document: those that a smaller document has, negative ones included. One row is carried on."""
    carried = None
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
        before = 0 if carried is None else 1
        if before:
            rows = np.concatenate([carried, rows], axis=1)
        if rows.shape[1] == before:
            continue
        window, doc = rows
        start = np.maximum.accumulate(np.where(np.append(True, window[1:] != window[:-1]), np.arange(len(doc)), 0))
        covered = (doc > doc[start]) | (window < 0)
        covered[:before] = False
        if covered.any():
            yield pa.RecordBatch.from_arrays([pa.array(doc[covered]), pa.array(np.where(window < 0, ~window, window)[covered])], ["doc", "content"])
        carried = rows[:, start[-1]:start[-1] + 1]


_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
_RESULT = T.StructType([T.StructField("spans", T.ArrayType(_SPAN)), T.StructField("kept", T.BinaryType())])


def _cut(length: int) -> Callable:
    """Column function of a text and its covered units and windows: removed byte spans and the bytes kept."""
    def one(text: str | None, covered: np.ndarray) -> dict:
        raw = utf8(text)
        if not len(covered):
            return {"spans": [], "kept": raw}
        covered = np.sort(covered)
        edges = np.zeros(len(raw) + 1, np.int64)
        for offset, piece in _pieces(text, length):
            _, content, first, end = units(piece, length)
            whole = _among(content, covered)
            np.add.at(edges, offset + first[whole], 1)
            np.add.at(edges, offset + end[whole] + length - 1, -1)
            windows = covered[~_among(covered, np.sort(content[whole].view(np.int64)))]
            if not len(windows):
                continue
            at = _ranges(first[~whole], end[~whole])
            at = at[_among(_windows(_hash_sums(piece), at, length), windows)]
            np.add.at(edges, offset + at, 1)
            np.add.at(edges, offset + at + length, -1)
        gone = np.cumsum(edges)[:-1] > 0
        turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
        return {"spans": [{"start": s, "end": e} for s, e in turns.reshape(-1, 2).tolist()],
                "kept": np.frombuffer(raw, np.uint8)[~gone].tobytes()}

    def apply(texts: pa.Array, covered: pa.Array) -> pa.Array:
        none = np.zeros(0, np.int64)
        rows = [one(t.as_py(), c.values.to_numpy(zero_copy_only=False) if c.is_valid else none) for t, c in zip(texts, covered)]
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("kept", pa.binary())]))

    return F.arrow_udf(apply, _RESULT)


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text_col``, the removed ``spans`` (byte starts and ends) and the ``kept`` bytes of every row.

    ``length`` is that of the strings compared, in bytes: at least 32 and at most 79.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    found = docs.filter("doc is not null").mapInArrow(_unit_rows(length), "content bigint, anchor bigint, doc bigint")
    known = scratch.keep(_dealt(found, "anchor", "content", "doc").mapInArrow(_known_units, "doc bigint, content bigint, covered boolean"))
    scratch.free_shuffles()
    open_units = known.filter("not covered").groupBy("doc").agg(F.collect_set("content").alias("wanted"))
    single = docs.join(open_units, "doc").select("doc", "text", "wanted").mapInArrow(_window_rows(length), "window bigint, doc bigint")
    windows = scratch.keep(_dealt(single, "window", "doc").mapInArrow(_covered_windows, "doc bigint, content bigint"))
    scratch.free_shuffles()
    covered = known.filter("covered").select("doc", "content").union(windows).groupBy("doc").agg(F.collect_set("content").alias("covered"))
    return (docs.join(covered, "doc", "left").withColumn("r", _cut(length)("text", "covered"))
            .select(F.col("doc").alias(id_col), F.col("text").alias(text_col), "r.spans", "r.kept"))
