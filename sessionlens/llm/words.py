"""Words and shingles of whole texts as numpy arrays, for use inside Spark tasks.

A word is a longest run of characters other than the ASCII white space ``\\x20`` and
``\\x09``-``\\x0D``; that is how ``bytes.split`` cuts, and ``bytes.lower`` lower-cases A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


def utf8(text: str | None) -> bytes:
    """The text's bytes; null counts as empty."""
    return (text or "").encode("utf-8", "replace")


def hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(word_hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash for each window of ``k`` successive words (``k`` up to 8), in order.

    Fewer words than ``k`` make one window of them all; no words make none.
    """
    n = len(word_hashes)
    if not n:
        return word_hashes
    size = min(k, n)
    total = np.full(n - size + 1, size, np.uint64)
    for i in range(size):
        total += word_hashes[i:n - size + 1 + i] * _ODD[i]
    return mixed(total)


GAP = 8
_BARE = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def bare_words(text: str | None) -> list[bytes]:
    """Words in lower case without ASCII punctuation, which also separates words."""
    return utf8((text or "").lower()).translate(_BARE).split()


def in_portions(texts: list[str | None], max_chars: int = 2_000_000) -> Iterator[tuple[int, list[str | None]]]:
    """The texts in runs of about ``max_chars``, each with its first text's number, to bound memory."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= max_chars:
            yield start, texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def _cuts(texts: pa.Array, max_bytes: int) -> list[tuple[int, int]]:
    """Start and number of successive rows that hold about ``max_bytes`` together."""
    sizes = pc.list_value_length(texts) if pa.types.is_list(texts.type) else pc.binary_length(texts)
    number = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
    return [(start, end - start) for start, end in zip(edges, edges[1:]) if end > start]


def portions(rows: pa.RecordBatch, text_col: str, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows with about ``max_bytes`` of text each, so that only these become Python objects at a time."""
    return (rows.slice(*cut) for cut in _cuts(rows.column(text_col), max_bytes))


def by_portions(texts: pa.Array, kind: pa.DataType, convert: Callable[[list], list], max_bytes: int = 2_000_000) -> pa.Array:
    """``convert`` applied to a column in runs of about ``max_bytes`` (or list items), with the results as one array."""
    done = [pa.array(convert(texts.slice(*cut).to_pylist()), kind) for cut in _cuts(texts, max_bytes)]
    return pa.concat_arrays(done) if done else pa.array([], kind)


def joined_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bare-word hashes of several texts in one array, with the start and end of each text in it.

    ``GAP`` zeros follow each text, so a window of up to ``GAP`` words over two texts equals no window
    of a single one.
    """
    parts, starts, ends, at = [], [], [], 0
    gap = np.zeros(GAP, np.uint64)
    for text in texts:
        words = hashes(bare_words(text))
        parts += [words, gap]
        starts.append(at)
        ends.append(at + len(words))
        at += len(words) + GAP
    return np.concatenate(parts), np.array(starts), np.array(ends)
