"""Benchmark decontamination by greedy string tiling, which also finds reordered passages.

A text and a benchmark item are tiled with their common word runs: runs of equal rolling hashes
(Karp-Rabin) of ``min_match`` words are extended as far as the words agree, the longest run is marked on
both sides, and this repeats with what is left unmarked. The share of the item's words under tiles is
its coverage, so an item whose sentences were shuffled is covered as fully as a verbatim one.

The benchmark is the query set: it is cut into blocks of at most about ``block_words`` words, and each
block is broadcast and compared with every text in the scan of the documents, without a shuffle.

Defined results: null and empty texts and items leak nothing; items shorter than ``min_match`` words are
too short to tell and are never reported; repeated rows are judged alike; ids may be null.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import bare_words, by_portions, hashes, in_portions, joined_hashes, mixed, windows

_LEAK = {"item_id": (T.LongType(), pa.int64()), "coverage": (T.DoubleType(), pa.float64()),
         "n_matched": (T.IntegerType(), pa.int32()), "n_tiles": (T.IntegerType(), pa.int32())}
_LEAKS = T.ArrayType(T.StructType([T.StructField(name, kinds[0]) for name, kinds in _LEAK.items()]))


NO_WINDOW = np.array([0, 1], np.uint64)  # what stands beside the outer windows of an item, and of a text


class Edges:
    """Places in the items where a window stands, by the window and by its neighbour on one side."""

    def __init__(self, seeds: np.ndarray, beside: np.ndarray, item: np.ndarray, at: np.ndarray):
        order = np.lexsort((beside, seeds))
        self.seeds, self.item, self.at = seeds[order], item[order], at[order]
        both = mixed(self.seeds + mixed(beside[order]))
        self.both, self.first, self.count = np.unique(both, return_index=True, return_counts=True)

    def where_runs_stop(self, found: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows of item, diagonal and place in the text, sorted, for equal windows whose neighbours differ.

        Places with equal windows lie together, and among them those with equal neighbours, which are passed over as a
        whole. So the work depends on the runs and not on their lengths.
        """
        low, high = np.searchsorted(self.seeds, found, "left"), np.searchsorted(self.seeds, found, "right")
        both = mixed(found + mixed(beside))
        same = np.minimum(np.searchsorted(self.both, both), len(self.both) - 1)
        alike = self.both[same] == both
        skip_from = np.where(alike, self.first[same], high)
        skip_to = np.where(alike, self.first[same] + self.count[same], high)
        starts, sizes = np.concatenate([low, skip_to]), np.concatenate([skip_from - low, high - skip_to])
        hit = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        text_at = np.repeat(np.concatenate([at, at]), sizes)
        rows = np.stack([self.item[hit], text_at - self.at[hit], text_at])
        return rows[:, np.lexsort(rows[::-1])]


class ItemIndex:
    """The benchmark items of one block and the hashes of their word windows."""

    def __init__(self, items: list[tuple[int | None, str | None]], min_match: int):
        self.ids = [i for i, _ in items]
        self.words = [hashes(bare_words(text)) for _, text in items]
        self.min_match = min_match
        seeds = [windows(w, min_match) for w in self.words if len(w) >= min_match]
        item = np.repeat([i for i, w in enumerate(self.words) if len(w) >= min_match], [len(s) for s in seeds]).astype(np.int64)
        flat, at = (np.concatenate([*parts, np.zeros(0, kind)]) for parts, kind in
                    ((seeds, np.uint64), ([np.arange(len(s)) for s in seeds], np.int64)))
        before, after = (np.concatenate([*parts, flat[:0]]) for parts in (
            [np.append(NO_WINDOW[:1], s[:-1]) for s in seeds], [np.append(s[1:], NO_WINDOW[:1]) for s in seeds]))
        self.seeds = np.unique(flat)
        self.starts, self.ends = Edges(flat, before, item, at), Edges(flat, after, item, at)

    def known(self, found: np.ndarray) -> np.ndarray:
        """Which of the window hashes occur in some item."""
        if not len(self.seeds):
            return np.zeros(len(found), bool)
        return self.seeds[np.minimum(np.searchsorted(self.seeds, found), len(self.seeds) - 1)] == found

    def tilings(self, found: np.ndarray, places: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """Tiles (start in ``found``, start in item, words) per item, from the known windows of one text at ``places``."""
        beside = lambda step: np.where((places + step >= 0) & (places + step < len(found)),
                                       found[np.clip(places + step, 0, len(found) - 1)], NO_WINDOW[1])
        starts = self.starts.where_runs_stop(found[places], beside(-1), places)
        ends = self.ends.where_runs_stop(found[places], beside(1), places)
        item, diagonal, first = starts
        runs: dict[int, list[tuple[int, int, int]]] = {}
        for i, a, b, n in zip(*(v.tolist() for v in (item, first, first - diagonal, ends[2] - first + self.min_match))):
            runs.setdefault(i, []).append((a, b, n))
        return {i: greedy_tiles(r, len(self.words[i]), self.min_match) for i, r in runs.items()}


def greedy_tiles(runs: list[tuple[int, int, int]], item_length: int, min_match: int) -> list[tuple[int, int, int]]:
    """Longest common runs first, none overlapping a marked word on either side.

    ``runs`` are maximal common runs (start in text, start in item, length). A run that meets marked words
    is cut to its unmarked parts, which compete again if they have ``min_match`` words.
    """
    heap = [(-n, a, b) for a, b, n in runs]
    heapq.heapify(heap)
    text_marks: set[int] = set()
    item_marks = np.zeros(item_length, bool)
    tiles = []
    while heap and not item_marks.all():
        n, a, b = heapq.heappop(heap)
        free = ~item_marks[b:b - n]
        if not free.any():
            continue
        if text_marks:
            free &= np.fromiter((a + i not in text_marks for i in range(-n)), bool, -n)
        if free.all():
            tiles.append((a, b, -n))
            item_marks[b:b - n] = True
            text_marks.update(range(a, a - n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]])))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= min_match:
                heapq.heappush(heap, (start - end, a + start, b + start))
    return tiles


def _leaks_of(index: ItemIndex, texts: list[str | None], min_coverage: float) -> list[list[dict]]:
    out: list[list[dict]] = [[] for _ in texts]
    for first, portion in in_portions(texts):
        words, starts, ends = joined_hashes(portion)
        found = windows(words, index.min_match)
        places = np.flatnonzero(index.known(found))
        owner = np.searchsorted(starts, places, "right") - 1
        for text in np.unique(owner).tolist():
            at = places[owner == text] if len(places) < 64 else places[slice(*np.searchsorted(owner, [text, text + 1]))]
            for item, tiles in index.tilings(found, at).items():
                matched = sum(n for _, _, n in tiles)
                if matched >= min_coverage * len(index.words[item]):
                    out[first + text].append({"item_id": index.ids[item], "coverage": matched / len(index.words[item]),
                                              "n_matched": matched, "n_tiles": len(tiles)})
    return out


def _block_column(items: list[tuple[int | None, str | None]], min_match: int, min_coverage: float) -> Callable:
    made: list[ItemIndex] = []

    def apply(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(ItemIndex(items, min_match))
        return by_portions(texts, pa.list_(pa.struct([(name, kinds[1]) for name, kinds in _LEAK.items()])),
                           lambda part: _leaks_of(made[0], part, min_coverage))

    return F.arrow_udf(apply, _LEAKS)


def leaks_column(benchmark: DataFrame, text: Column, min_match: int = 5, min_coverage: float = 0.5,
                 block_words: int = 2_000_000) -> Column:
    """The benchmark items that each text covers by ``min_coverage`` or more, as an array of structs."""
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / (5 * block_words)))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    parts = []
    for number in range(blocks):
        rows = [tuple(r) for r in items.filter(block == number).collect()]  # bounded by block_words
        parts.append(_block_column(rows, min_match, min_coverage)(text))
    return parts[0] if len(parts) == 1 else F.flatten(F.array(*parts))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               **settings) -> DataFrame:
    """One row for each document and benchmark item that it leaks.

    Returns ``id_col``, ``item_id``, ``coverage`` (share of the item's words under tiles), ``n_matched`` words
    and ``n_tiles``. Settings are those of :func:`leaks_column`.
    """
    leaks = leaks_column(benchmark, F.col(text_col), **settings)
    return docs.select(F.col(id_col), F.explode(leaks).alias("leak")).select(id_col, "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """The documents that leak no benchmark item, with all their columns."""
    return docs.filter(F.size(leaks_column(benchmark, F.col(text_col), **settings)) == 0)
