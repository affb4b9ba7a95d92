"""Exact Jaccard self-join on word n-grams: which texts are near copies, and which groups they form.

Two sets of similarity ``t`` or more differ in few shingles: with ``n`` in the smaller set, in at most
``H = n (1 - t) / t``. The hash space is therefore cut into segments, so that by the pigeonhole principle
similar sets agree in some segment:

* Sets are signed per size band. Bands are as wide as partner sizes can differ, so partners lie in the same
  band or in adjacent ones, and each set is signed for its own band and the one below.
* In most bands a signature is the hash of all shingles in a segment. There are ``H + 1`` segments and some spare
  ones; each set leaves out as many signatures as there are spare segments, those with the fewest shingles, since
  these are shared by many unrelated sets. How costly a signature is depends only on its content, so two similar sets
  agree on the cheapest signature that they share, and both keep it.
* Where ``H`` is small there are too few segments to spare any. There a segment tolerates one difference: it is
  signed whole and with each single shingle deleted, which needs only half as many segments.

Equal sets are one node from the start. Sets that share a signature are then linked in two steps. First each set
is compared with a few members of its buckets, which joins most groups. Then every pair that shares a signature and
is still in different groups is compared, so no link between groups is lost, while pairs within a group are never
listed. Pairs that a bit sketch proves to differ too much are left out; the rest are compared exactly.

Defined results: null texts and texts without words have no shingles and link with nothing; texts with fewer words
than ``n`` have one shingle of all their words. Repeated ids are judged row by row and share their smallest reachable id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import connected_components
from ..scratch import Scratch
from .words import by_portions, hashes, mixed, portions, utf8, windows

SMALLEST_ID = -(1 << 63)
TRIED_MEMBERS = 8
CHUNK = 2048


@dataclass(frozen=True)
class Similarity:
    """Shingle length in words and the least similarity in percent."""

    words: int = 4
    percent: int = 85

    def differences(self, size: int) -> int:
        """Most shingles in which a set of ``size`` and a similar one that is no smaller can differ."""
        return size * (100 - self.percent) // self.percent

    def similar(self, common: int, union: int) -> bool:
        return 100 * common >= self.percent * union


@lru_cache(maxsize=8)
def _band_starts(percent: int) -> np.ndarray:
    """The first set size of each band, for all sizes below 2 ** 40."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; only A-Z are lower-cased."""
    return np.unique(windows(hashes(utf8(text).lower().split()), words))


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set, equal for equal sets."""
    return int(mixed(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def signatures(shingles: np.ndarray, like: Similarity) -> np.ndarray:
    """The signatures of one set in its size band and the one below."""
    size, starts = len(shingles), _band_starts(like.percent)
    band = int(np.searchsorted(starts, size, "right")) - 1
    spread = mixed(shingles)
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread)])
    out = []
    for b in (band, band - 1):
        if b < 0 or (largest := int(starts[b + 1]) - 1) * 100 // like.percent < size:
            continue
        allowed = like.differences(largest)
        if not allowed:
            continue  # only equal sets are similar, and those are one node already
        whole = allowed > 3
        segments = allowed + 1 + -(-(allowed + 1) // 4) if whole else (allowed + 2) // 2
        part = ((shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        count = np.bincount(part, minlength=segments)
        ends = np.cumsum(count)
        content = before[ends] - before[ends - count]
        salt = mixed(np.arange(segments, dtype=np.uint64) + np.uint64(b << 40))
        signed = mixed(content + salt)
        if whole:
            signed = signed[np.lexsort((signed, -count))[:allowed + 1]]
        else:
            signed = np.concatenate([signed, mixed(content[part] - spread + salt[part])])
        out.append(signed)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray, like: Similarity) -> bytes:
    """Bits that each shingle flips: two sketches differ in no more bits than their sets in shingles."""
    bits = 64 << max(0, (8 * like.differences(len(shingles)) // 64).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def may_be_similar(a: bytes, b: bytes, size_a: int, size_b: int, like: Similarity) -> bool:
    """False only if the sketches prove that the sets differ in too many shingles."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    short = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, short), axis=0) for v in (x, y))
    return int(np.bitwise_count(x ^ y).sum()) <= like.differences(min(size_a, size_b))


def _shingled(docs: DataFrame, like: Similarity) -> DataFrame:
    """doc_id, text_hash, n_shingles and set_id (null for empty sets) of every row."""
    def named(text: str | None) -> dict:
        found = shingle_set(text, like.words)
        return {"n_shingles": len(found), "set_id": set_id(found) if len(found) else None}

    def sets(texts: pa.Array) -> pa.Array:
        return by_portions(texts, pa.struct([("n_shingles", pa.int64()), ("set_id", pa.int64())]), lambda part: [named(text) for text in part])

    kind = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType())])
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.arrow_udf(sets, kind)(F.col("text")).alias("s"))
            .select("doc_id", "text_hash", "s.*"))


def _signed(like: Similarity) -> Callable:
    """A row for each signature of each set. A task signs equal sets once, so copies of a text add no rows to its signatures' keys."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for texts in (part.column(0).to_pylist() for part in portions(batch, "text")):
                sets = {set_id(s): s for s in (shingle_set(t, like.words) for t in texts) if len(s)}
                sets = {name: s for name, s in sets.items() if name not in done}
                done.update(sets)
                signed = [signatures(s, like) for s in sets.values()]
                if signed:
                    sig = np.concatenate(signed).view(np.int64)
                    own = np.repeat(np.array(list(sets), np.int64), [len(s) for s in signed])
                    yield pa.RecordBatch.from_arrays([pa.array(sig), pa.array(own)], ["sig", "set_id"])
    return rows


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by signature and set, the distinct ones whose signature several sets have.

    Only one row is carried from batch to batch, however many sets share a signature.
    """
    carried, given = None, False  # the last row, and whether it has been given out
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
        if carried is not None:
            rows = np.concatenate([carried, rows], axis=1)
        if not rows.shape[1]:
            continue
        new = np.ones(rows.shape[1], bool)
        new[1:] = (np.diff(rows) != 0).any(axis=0)
        rows = rows[:, new]
        same = np.diff(rows[0]) == 0
        keep = np.zeros(rows.shape[1], bool)
        keep[1:] |= same
        keep[:-1] |= same
        last = bool(keep[-1]) or (given and len(keep) == 1)
        if given:
            keep[0] = False
        carried, given = rows[:, -1:], last
        if keep.any():
            yield pa.RecordBatch.from_arrays([pa.array(rows[0, keep]), pa.array(rows[1, keep])], ["sig", "set_id"])


def _sketches(like: Similarity) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in (part.column(0).to_pylist() for part in portions(batch, "text")):
                sets = [shingle_set(t, like.words) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([sketch(s, like) for s in sets], pa.binary()), pa.array(texts, pa.string())],
                    ["set_id", "size", "sketch", "text"])
    return rows


def _plausible(pairs: DataFrame, bodies: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (``a``, ``b``) of sets that their sizes and sketches do not rule out, with the sketches' distance test."""
    def test(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        return pa.array([may_be_similar(*row, like) for row in zip(*(c.to_pylist() for c in (a, b, size_a, size_b)))], pa.bool_())

    side = lambda name: bodies.select(F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    close = 100 * F.least("size_a", "size_b") >= like.percent * F.greatest("size_a", "size_b")
    return (pairs.join(side("a"), "a").join(side("b"), "b").filter(close)
            .filter(F.arrow_udf(test, T.BooleanType())("sketch_a", "sketch_b", "size_a", "size_b")).select("a", "b"))


def _similar(pairs: DataFrame, bodies: DataFrame, like: Similarity) -> DataFrame:
    """The pairs whose whole texts are similar, as edges ``src``, ``dst``."""
    def test(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = shingle_set(x.as_py(), like.words), shingle_set(y.as_py(), like.words)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(like.similar(common, len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    side = lambda name: bodies.select(F.col("set_id").alias(name), F.col("text").alias(f"text_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").filter(F.arrow_udf(test, T.BooleanType())("text_a", "text_b"))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _with_hubs(shared: DataFrame) -> DataFrame:
    """Each shared signature's sets with its ``hub``: the member that has most in common with other sets.

    An original has more in common with its altered copies than these have with each other.
    """
    sizes = shared.groupBy("sig").agg(F.count("*").alias("n"))
    weight = shared.join(sizes, "sig").groupBy("set_id").agg(F.sum("n").alias("weight"))
    hubs = shared.join(weight, "set_id").groupBy("sig").agg(F.max_by("set_id", F.struct("weight", "set_id")).alias("hub"))
    return shared.join(hubs, "sig")


def _closest_hubs(shared: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of a set and the hubs that it shares most signatures with."""
    tried = shared.filter("hub != set_id").groupBy("set_id", "hub").agg(F.count("*").alias("n"))
    best = tried.withColumn("rank", F.expr("row_number() over (partition by set_id order by n desc, hub)")).filter(F.col("rank") <= TRIED_MEMBERS)
    return best.select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct()


def _folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches of different lengths as rows of the shortest length."""
    short = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, short // 8), axis=0) for s in sketches])


def _pairs_apart(like: Similarity) -> Callable:
    """From rows sorted by bucket part: the pairs in different groups that sizes and sketches do not rule out."""
    def pairs(part: list[tuple]) -> list[tuple[int, int]]:
        _, low, high, chunk, ids, groups, sizes, sketches = map(list, zip(*part))
        bits, groups, sizes, chunk = _folded(sketches), np.array(groups), np.array(sizes), np.array(chunk)
        most = sizes * (100 - like.percent) // like.percent
        out = []
        for i in range(len(part) - 1):
            other = (groups[i + 1:] != groups[i]) & ((low[0] == high[0]) | (chunk[i + 1:] != chunk[i]))
            at = i + 1 + np.flatnonzero(other & (100 * np.minimum(sizes[i + 1:], sizes[i]) >= like.percent * np.maximum(sizes[i + 1:], sizes[i])))
            if len(at):
                differ = np.bitwise_count(bits[at] ^ bits[i]).sum(axis=1)
                out += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for j in at[differ <= np.minimum(most[at], most[i])].tolist()]
        return out

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part: list[tuple] = []
        found: set[tuple[int, int]] = set()
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if part and row[:3] != part[0][:3]:
                    found.update(pairs(part))
                    part = []
                part.append(row)
            if len(found) > 100_000:
                yield _pair_batch(found)
                found = set()
        if part:
            found.update(pairs(part))
        yield _pair_batch(found)

    return rows


def _pair_batch(found: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _between_groups(shared: DataFrame, groups: DataFrame, bodies: DataFrame, like: Similarity) -> DataFrame:
    """All pairs ``a``, ``b`` that share a signature, are in different groups and may be similar.

    Buckets with the same hub have much the same members, so these are compared once for all such buckets. They are cut
    into chunks of about ``CHUNK`` sets, and each pair of chunks is compared by itself.
    """
    named = (shared.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
             .select("sig", "hub", "set_id", F.coalesce("component", "set_id").alias("group")))
    several = named.groupBy("sig").agg(F.min("group").alias("one"), F.max("group").alias("other")).filter("one != other").select("sig")
    members = named.join(several, "sig", "left_semi").select("hub", "set_id", "group").distinct()
    chunks = members.groupBy("hub").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    rows = (members.join(chunks, "hub").join(bodies.select("set_id", "size", "sketch"), "set_id")
            .withColumn("chunk", F.pmod(F.xxhash64("set_id"), "chunks").cast("int"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))
    key = ["hub", "low", "high"]
    return (rows.select("hub", F.least("chunk", "with").alias("low"), F.greatest("chunk", "with").alias("high"), "chunk", "set_id",
                        "group", "size", "sketch")
            .repartition(*key).sortWithinPartitions(*key).mapInArrow(_pairs_apart(like), "a bigint, b bigint").distinct())


def group_near_copies(docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row: the smallest id that links lead to, its own included.

    Also returns ``text_hash`` and ``group``, which names the group of a text (null without words) even where ids repeat.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    scratch = Scratch(docs.sparkSession, "ngram-join")
    sets = scratch.keep(_shingled(docs, like))
    shared = scratch.keep(docs.select("text").mapInArrow(_signed(like), "sig bigint, set_id bigint")
                          .repartition("sig").sortWithinPartitions("sig", "set_id")
                          .mapInArrow(_shared, "sig bigint, set_id bigint"))

    key = F.coalesce("doc_id", F.lit(SMALLEST_ID))
    one_row = (sets.filter("set_id is not null").groupBy("set_id").agg(F.min(F.struct(key.alias("key"), "text_hash")).alias("row"))
               .join(shared.select("set_id").distinct(), "set_id", "left_semi").select("row.*"))
    bodies = (docs.select(key.alias("key"), F.xxhash64("text").alias("text_hash"), "text")
              .join(one_row, ["key", "text_hash"], "left_semi").dropDuplicates(["key", "text_hash"]))
    bodies = scratch.keep(bodies.select("text").mapInArrow(_sketches(like), "set_id bigint, size bigint, sketch binary, text string"))

    scratch.free_shuffles()
    shared = scratch.keep(_with_hubs(shared))
    links = scratch.keep(_similar(_plausible(_closest_hubs(shared), bodies, like), bodies, like))
    apart = _between_groups(shared, connected_components(links), bodies, like)
    links = links.union(scratch.keep(_similar(apart, bodies, like)))

    groups = connected_components(links)
    least = sets.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    least = (least.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    ids = least.groupBy("component").agg(F.min("least").alias("component_id"))
    named = least.select("set_id", "component").join(ids, "component").select("set_id", "component_id", F.col("component").alias("group"))
    return (sets.join(named, "set_id", "left")
            .select(F.col("doc_id").alias(id_col), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash", "group"))


def one_per_group(docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near copies, that with the smallest id, and every row without words; all columns stay."""
    key, text_hash = F.coalesce(F.col(id_col).cast("bigint"), F.lit(SMALLEST_ID)).alias("key"), F.col("text_hash")
    groups = group_near_copies(docs, like, id_col, text_col).filter("group is not null")
    first = groups.groupBy("group").agg(F.min(F.struct(key, text_hash)).alias("first")).select("first.*")
    has_words = F.coalesce(F.col(text_col), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    rows = docs.filter(has_words).select(key, F.xxhash64(text_col).alias("text_hash"), F.struct("*").alias("row"))
    kept = rows.join(first, ["key", "text_hash"], "left_semi").dropDuplicates(["key", "text_hash"]).select("row.*")
    return kept.unionByName(docs.filter(~has_words))
