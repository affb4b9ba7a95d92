"""Periodic runs of words: stretches that repeat themselves at least four times, and texts without the repeats.

A run is a stretch of at least six words that has a smallest period of q words, is at least 4 q words long, and that no
neighbouring word extends. Runs are found on a grammar of the text. Re-Pair replaces pairs of symbols that occur at least
twice by new symbols, level by level, until none repeats; the rest is then halved into a balanced tree. The smallest grammar
symbol around a run has the run across the border of its two parts. So each symbol is searched once, and only around its
border; what is found holds at every place where the symbol stands, and the pieces of one run merge to the whole.

In a run every pair of neighbouring words occurs three times or more. Pairs that are rarer in their text cut it into
stretches, and those under six words need no grammar. Stretches of all texts at hand share one grammar.

Inside a symbol, equal spans are compared by 62-bit polynomial hashes of their words' 64-bit hashes.

Defined results: null and empty texts have no runs. Repeated rows get equal results. Clashing output columns are replaced.
Each text is handled as a whole, several short ones at a time, and needs memory in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .words import hashes, mixed, portions, utf8

MIN_EXPONENT, MIN_WORDS = 4, 6
#: In a run of four periods each pair of neighbouring words occurs so often.
MIN_PAIRS = 3
#: Borders and periods that are compared at a time.
STEP = 1 << 21

_PRIME = (1 << 31) - 1
_BASES = (911_382_323, 972_663_749)
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))
_RUNS_ARROW = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


class Spans:
    """Equality of spans of a sequence, by hashes of its prefixes."""

    def __init__(self, words: np.ndarray):
        n, self.prefix, self.power = len(words), [], []
        for shift, base in zip((0, 32), _BASES):
            power = np.ones(1, np.int64)
            while len(power) <= n:
                power = np.concatenate([power, power * (power[-1] * base % _PRIME) % _PRIME])
            values = (words >> np.uint64(shift)).astype(np.uint32).astype(np.int64) % _PRIME
            self.prefix.append(np.concatenate([[0], np.cumsum(values * power[:n] % _PRIME)]))
            self.power.append(power)

    def repeated(self, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether each span equals the one that starts ``period`` later."""
        same = np.ones(len(start), bool)
        for prefix, power in zip(self.prefix, self.power):
            first = (prefix[start + length] - prefix[start]) % _PRIME
            second = (prefix[start + period + length] - prefix[start + period]) % _PRIME
            same &= first * power[period] % _PRIME == second
        return same

    def reach(self, start: np.ndarray, limit: np.ndarray, period: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``start`` on (or before it) are repeated ``period`` later, ``limit`` at most."""
        low, high = np.zeros_like(limit), limit.copy()
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            good = self.repeated(start - middle if back else start, middle, period)
            low, high = np.where(open_ & good, middle, low), np.where(open_ & ~good, middle - 1, high)
        return low


def _ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each number ``n`` of ``counts`` the values 0 to n-1, and the place in ``counts`` that they belong to."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts), owner


def runs_across(words: np.ndarray, spans: Spans, start: np.ndarray, border: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Runs inside ``start`` to ``end`` that have the border within them: rows of symbol, first word, end, period.

    A run of four periods across the border has two equal periods in a row that end there, meet there or start there.
    """
    found, periods = [np.zeros((0, 4), np.int64)], np.where(end - start < MIN_WORDS, 0, (end - start) // MIN_EXPONENT)
    groups = np.cumsum(periods) // STEP
    for group in range(int(groups[-1]) + 1 if len(groups) else 0):
        chosen = np.flatnonzero(groups == group)
        period, owner = _ranges(periods[chosen])
        owner, period = chosen[owner], period + 1
        for shift in (-2, -1, 0):
            first = border[owner] + shift * period
            kept = np.flatnonzero((first >= start[owner]) & (first + 2 * period <= end[owner]))
            kept = kept[words[first[kept]] == words[first[kept] + period[kept]]]
            kept = kept[spans.repeated(first[kept], period[kept], period[kept])]
            at, q, symbol = first[kept], period[kept], owner[kept]
            left = at - spans.reach(at, at - start[symbol], q, back=True)
            right = at + q + spans.reach(at, end[symbol] - q - at, q)
            runs = np.stack([symbol, left, right, q], axis=1)
            found.append(runs[(left < border[symbol]) & (right > border[symbol]) & (right - left >= np.maximum(MIN_WORDS, MIN_EXPONENT * q))])
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.r_[True, (np.diff(runs[:, :3], axis=0) != 0).any(axis=1)][:len(runs)]]


def _replaceable(pairs: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Which pairs to replace now: those that repeat and are more frequent than the pairs they overlap with.

    Where the counts are equal a hash of the pair decides, so the choice is the same at each place of a repeated text. Of
    overlapping equal pairs, as in ``a a a a``, every other one is taken. Once no pair repeats, neighbours are joined two by two.
    """
    found, place, count = np.unique(pairs[inside], return_inverse=True, return_counts=True)
    rank = np.zeros(len(pairs), np.int64)
    if (count > 1).any():
        order = np.empty(len(count), np.int64)
        order[np.lexsort((mixed(found), count))] = np.arange(1, len(count) + 1)
        rank[inside] = np.where(count > 1, order, 0)[place]
    else:
        rank[inside] = 1
    changes = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]])
    level, sizes = rank[changes], np.diff(np.r_[changes, len(rank)])
    top = (level > 0) & (level > np.r_[0, level[:-1]]) & (level > np.r_[level[1:], 0])
    offset, _ = _ranges(sizes)
    return np.repeat(top, sizes) & (offset % 2 == 0)


def merged(runs: np.ndarray) -> np.ndarray:
    """Whole runs from their pieces, given and returned as rows of first word, end and period.

    Two runs of one period share less than a period, so pieces that share more belong together.
    """
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    offset = runs[:, 2] * (runs[:, 1].max(initial=0) + 1)
    reached = np.maximum.accumulate(runs[:, 1] + offset) - offset
    first = np.flatnonzero(np.r_[True, (runs[1:, 2] != runs[:-1, 2]) | (runs[1:, 0] > reached[:-1] - runs[1:, 2])][:len(runs)])
    return np.stack([runs[first, 0], np.maximum.reduceat(runs[:, 1], first) if len(first) else runs[:0, 1], runs[first, 2]], axis=1)


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All runs of several stretches in one array of word hashes: rows of first word, end and period.

    ``ends`` is true at the last word of every stretch; no run goes on behind it.
    """
    spans, found = Spans(words), [np.zeros((0, 3), np.int64)]
    symbols = np.unique(words, return_inverse=True)[1].astype(np.uint64)
    places, last, named = np.arange(len(words)), ends, np.uint64(len(words))
    while not last.all():
        inside = np.flatnonzero(~last)
        pairs = np.zeros(len(symbols), np.uint64)
        pairs[inside] = symbols[inside] << np.uint64(32) | symbols[inside + 1]
        left = np.flatnonzero(_replaceable(pairs, inside))
        _, first, name = np.unique(pairs[left], return_index=True, return_inverse=True)
        behind = np.r_[places, len(words)][left + 2]
        runs = runs_across(words, spans, places[left][first], places[left + 1][first], behind[first])
        counts = np.bincount(runs[:, 0], minlength=len(first))
        number, occurrence = _ranges(counts[name])
        run = runs[(np.cumsum(counts) - counts)[name[occurrence]] + number]
        moved = (places[left] - places[left][first][name])[occurrence]
        found.append(np.stack([run[:, 1] + moved, run[:, 2] + moved, run[:, 3]], axis=1))
        symbols[left], named = named + name.astype(np.uint64), named + np.uint64(len(first))
        kept = np.ones(len(symbols), bool)
        last = last.copy()
        last[left] = last[left + 1]
        kept[left + 1] = False
        symbols, places, last = symbols[kept], places[kept], last[kept]
    return merged(np.concatenate(found))


def _stretches(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that runs can hold, and which of them end a stretch.

    Pairs are counted in a table by hash, so a rare pair may count for more than it is and stay, but none is lost.
    """
    at, ends = np.arange(len(words)), np.r_[text[1:] != text[:-1], True][:len(words)]
    for _ in range(4):  # each cut may make other pairs rare; one round is enough for right results
        pairs = mixed(words[at] + mixed(np.roll(words[at], -1) + text[at].astype(np.uint64)))
        bits = max(12, len(at).bit_length() + 2)
        slot = (pairs >> np.uint64(64 - bits)).astype(np.int64)
        frequent = (np.bincount(slot[~ends], minlength=1 << bits)[slot] >= MIN_PAIRS) & ~ends
        number = np.cumsum(~frequent) - ~frequent
        long = np.bincount(number)[number] >= MIN_WORDS
        at, ends = at[long], ~frequent[long]
    return at, ends


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """For each text, given as its words, all runs as (start, length, period), by start, then period."""
    sizes = np.array([len(words) for words in texts], np.int64)
    words = np.concatenate([hashes(words) for words in texts] or [np.zeros(0, np.uint64)])
    text = np.repeat(np.arange(len(texts)), sizes)
    at, ends = _stretches(words, text)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = find_runs(words[at], ends)
    offsets = np.cumsum(sizes) - sizes
    for start, end, period in zip(at[runs[:, 0]].tolist(), (runs[:, 1] - runs[:, 0]).tolist(), runs[:, 2].tolist()):
        found[text[start]].append((start - int(offsets[text[start]]), end, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, with only the first period of each run."""
    for start, length, period in runs:
        words[start + period:start + length] = [None] * (length - period)
    return b" ".join(filter(None, words) if runs else words)


def collapse_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of every whole text, and its words without the repeats, joined by single spaces.

    ``runs_col`` is an array of (start, length, period) in words counted from 0, by start, then period.
    """
    kept = [name for name in docs.columns if name not in (runs_col, collapsed_col)]
    schema = T.StructType([*docs.select(kept).schema, T.StructField(runs_col, RUNS), T.StructField(collapsed_col, T.StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in portions(batch, text_col):
                words = [utf8(text).split() for text in rows.column(text_col).to_pylist()]
                runs = runs_of_texts(words)
                collapsed = pa.array((_without_repeats(*pair).decode() for pair in zip(words, runs)), pa.string())
                items = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
                yield pa.RecordBatch.from_arrays([*rows.select(kept).columns, pa.array(items, _RUNS_ARROW), collapsed], names=schema.names)

    return docs.mapInArrow(collapse, schema)
