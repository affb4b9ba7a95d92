"""Toxicity scores: a lexicon learned from labelled texts, matched with up to one misspelling, and
weighted by the words around each match.

The lexicon is a trie. A word is read by a Levenshtein automaton run over that trie: a state is the
set of (trie node, errors so far) that the letters read can have reached. States are numbered when
they first occur, so reading a letter is one table lookup and most words fail after three or four.

An entry is a whole word, or a stem that a family of words begins with. A word's evidence is the
share of training texts with that entry that are toxic; for misspelled words the share is measured
apart, so an entry one letter away from ordinary words adds little. A match inside quotation marks
or next to a reporting word counts less than one aimed at the reader. Such uses are left out when the
shares are measured, so a term that clean texts only quote keeps its full weight elsewhere. The matches of a text combine
as independent causes.

Defined results: null and empty texts, and texts without a match, score the floor ``BASE_SCORE``.
Repeated rows get equal scores. Without usable labels the lexicon is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import by_portions, hashes, portions

BASE_SCORE = 0.01
MIN_FUZZY_LENGTH = 5
#: The automaton starts anew beyond so many states, which bounds its memory.
MAX_STATES = 20_000
CONTEXT_WORDS = 4
#: As many toxic texts found make up for one false alarm.
CLEAN_COST = 5
QUOTED, AIMED = 0.45, 1.1
QUOTES = "\"“”„«»‘’"
_QUOTE_SET = frozenset(QUOTES)
REPORTING = frozenset("called calls calling said says saying quoted quote quotes term word words slur wrote".split())
READER = frozenset("you your you're youre yourself u ur".split())
EDGES = ".,;:!?()[]{}<>'`*_-|/\\%&#$~^+=" + QUOTES

#: One lexicon entry: text, whether it is a stem, toxic share of texts with it, the same for misspellings.
Entry = tuple[str, bool, float, float]


class FuzzyLexicon:
    """A Levenshtein automaton of distance one over the trie of all entries, built as words are read."""

    def __init__(self, entries: list[Entry]):
        self.entries = entries
        self._children: list[dict[str, int]] = [{}]
        self._whole: dict[int, int] = {}
        self._stem: dict[int, int] = {}
        for number, (text, is_stem, _, _) in enumerate(entries):
            node = 0
            for char in text:
                if char not in self._children[node]:
                    self._children[node][char] = len(self._children)
                    self._children.append({})
                node = self._children[node][char]
            (self._stem if is_stem else self._whole)[node] = number
        self._forget()

    def _forget(self) -> None:
        """Start with no states but the first; those that words need are made anew."""
        self._states: list[frozenset] = []
        self._numbers: dict[frozenset, int] = {}
        self._next: list[dict[str, int]] = []
        self._stem_hit: list[tuple[int, int] | None] = []
        self._word_hit: list[tuple[int, int] | None] = []
        self._start = self._number({(0, 0)})

    def _number(self, reached: set[tuple[int, int]]) -> int:
        closed = set(reached)
        closed |= {(child, 1) for node, errors in reached if not errors for child in self._children[node].values()}
        closed = frozenset((node, e) for node, e in closed if not e or (node, 0) not in closed)
        if closed not in self._numbers:
            self._numbers[closed] = len(self._states)
            self._states.append(closed)
            self._next.append({})
            self._stem_hit.append(self._best(closed, self._stem))
            self._word_hit.append(self._best(closed, self._whole))
        return self._numbers[closed]

    def _best(self, state: frozenset, ends: dict[int, int]) -> tuple[int, int] | None:
        hits = [(errors, ends[node]) for node, errors in state if node in ends
                and (not errors or len(self.entries[ends[node]][0]) >= MIN_FUZZY_LENGTH)]
        return min(hits)[::-1] if hits else None

    def _step(self, state: int, char: str) -> int:
        reached = set()
        for node, errors in self._states[state]:
            child = self._children[node].get(char)
            if child is not None:
                reached.add((child, errors))
            if not errors:
                reached.add((node, 1))
                reached.update((other, 1) for other in self._children[node].values())
        self._next[state][char] = new = self._number(reached) if reached else -1
        return new

    def match(self, word: str) -> tuple[int, int] | None:
        """(entry number, errors) of the closest entry that ``word`` is or begins with; else None."""
        if len(self._states) > MAX_STATES:
            self._forget()
        state, best = self._start, None
        for char in word:
            new = self._next[state].get(char)
            state = self._step(state, char) if new is None else new
            if state < 0:
                return best
            hit = self._stem_hit[state]
            if hit and (best is None or hit[1] < best[1]):
                best = hit
                if not hit[1]:
                    return hit
        hit = self._word_hit[state]
        return hit if hit and (best is None or hit[1] < best[1]) else best


def _reported(tokens: list[str], words: list[str]) -> set[int]:
    """Places of words that are quoted, in up to ``CONTEXT_WORDS`` words at once, or stand near a reporting word."""
    found: set[int] = set()
    opened = None
    for i, (token, word) in enumerate(zip(tokens, words)):
        if word in REPORTING:
            found.update(range(i - CONTEXT_WORDS, i + CONTEXT_WORDS + 1))
        if not _QUOTE_SET.isdisjoint(token):
            at = token.find(word)
            before, after = token[:at], token[at + len(word):]
            if not word:
                before, after = ("", token) if opened is not None else (token, "")
            if not _QUOTE_SET.isdisjoint(before):
                opened = i
            if not _QUOTE_SET.isdisjoint(after):
                if opened is not None and i - opened <= CONTEXT_WORDS + 1:
                    found.update(range(opened, i + 1))
                opened = None
    return found


def score_text(lexicon: FuzzyLexicon, text: str | None) -> float:
    """Probability that a whole text is toxic."""
    tokens = (text or "").lower().split()
    words = [w.strip(EDGES) for w in tokens]
    hits = {word: hit for word in set(words) if (hit := lexicon.match(word))}
    found: dict[int, float] = {}
    reported = _reported(tokens, words) if hits else ()
    for i, word in enumerate(words if hits else ()):
        if word in hits:
            number, errors = hits[word]
            near = words[max(0, i - CONTEXT_WORDS):i + CONTEXT_WORDS + 1]
            weight = QUOTED if i in reported else 1.0 if READER.isdisjoint(near) else AIMED
            found[number] = max(found.get(number, 0), min(0.999, lexicon.entries[number][3 if errors else 2] * weight))
    clean = 1 - BASE_SCORE
    for chance in found.values():
        clean *= 1 - chance
    return 1 - clean


@lru_cache(maxsize=2)
def _lexicon(entries: tuple[Entry, ...]) -> FuzzyLexicon:
    return FuzzyLexicon(list(entries))


def scorer(entries: list[Entry]) -> Callable:
    """The score as a column function of the text. ``entries`` is bounded by ``max_entries`` of the fit."""
    fixed = tuple(entries)

    def apply(texts: pa.Array) -> pa.Array:
        lexicon = _lexicon(fixed)
        return by_portions(texts, pa.float64(), lambda part: [score_text(lexicon, text) for text in part])

    return F.arrow_udf(apply, T.DoubleType())


_WORDS = T.StructType([T.StructField("word", T.StringType()), T.StructField("toxic", T.LongType()),
                       T.StructField("clean", T.LongType()), T.StructField("contexts", T.LongType())])


def _training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and distinct word that it uses unquoted, with a 64-bit set of the words seen before it."""
    for batch in (part for whole in batches for part in portions(whole, "text")):
        words, toxic, contexts = [], [], []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            tokens = (text or "").lower().split()
            read = [w.strip(EDGES) for w in tokens]
            reported = _reported(tokens, read)
            seen: dict[str, int] = {}
            bits = (hashes([w.encode("utf-8", "replace") for w in read]) % 64).tolist()
            for i, (before, word) in enumerate(zip([0, *bits], read)):
                if i not in reported:
                    seen[word] = seen.get(word, 0) | 1 << before
            words += seen
            contexts += seen.values()
            toxic += [label] * len(seen)
        signed = [c - (1 << 64) if c >> 63 else c for c in contexts]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(toxic, pa.int64()),
                                          pa.array([1 - t for t in toxic], pa.int64()), pa.array(signed, pa.int64())],
                                         ["word", "toxic", "clean", "contexts"])


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_texts: int = 16_000, max_entries: int = 2_000,
                  min_support: int = 6, id_col: str = "doc_id",
                  text_col: str = "text") -> list[Entry]:
    """Words and stems that labelled toxic texts use more than clean ones, with their measured toxic shares.

    ``labels`` has ``id_col`` and ``toxic`` (0 or 1). Of them, the ``max_texts`` with the smallest
    hashed ids are used; with that bound the sample is small enough to broadcast. An entry
    needs ``min_support`` toxic texts, as many different words before it (copies of one text
    repeat their contexts and so add no support), and more than ``CLEAN_COST`` toxic texts for each clean one.
    Quoted uses do not count. Of a chain of stems with nearly the same gain the longest stays.
    """
    sample = (labels.filter(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").cast("bigint").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_texts))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    sums = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_or("contexts").alias("contexts")]
    words = (texts.select("text", "toxic").mapInArrow(_training_words, _WORDS)
             .filter(F.length("word") > 2).groupBy("word").agg(*sums).persist())
    try:
        stems = (words.select(F.explode(F.transform(F.sequence(F.lit(4), F.greatest(F.lit(4), F.least(F.length("word"), F.lit(12)))),
                                                    lambda k: F.substring("word", F.lit(1), k))).alias("word"), "toxic", "clean", "contexts")
                 .groupBy("word").agg(*sums).withColumn("stem", F.lit(True)))
        found = (words.withColumn("stem", F.lit(False)).unionByName(stems)
                 .filter((F.col("toxic") >= min_support) & (F.bit_count("contexts") >= min_support)
                         & (F.col("toxic") > CLEAN_COST * F.col("clean")))
                 .orderBy(F.desc(F.col("toxic") - CLEAN_COST * F.col("clean")), "word", "stem").limit(4 * max_entries).collect())
        chosen = _longest(found)[:max_entries]
        fuzzy = _fuzzy_shares(words, [(w, stem, 0.0, 0.0) for w, stem, _, _ in chosen])
    finally:
        words.unpersist()
    return [(w, stem, (toxic + 1) / (toxic + clean + 1.02), fuzzy.get(i, 0.6)) for i, (w, stem, toxic, clean) in enumerate(chosen)]


def _longest(found: list) -> list[tuple[str, bool, int, int]]:
    """Entries without those that a kept entry covers or that a longer one with like gain replaces.

    The gain is the number of toxic texts less ``CLEAN_COST`` for each clean one.
    """
    gain = lambda counts: counts[0] - CLEAN_COST * counts[1]
    support = {(r["word"], r["stem"]): (r["toxic"], r["clean"]) for r in found}
    kept: dict[tuple[str, bool], tuple[int, int]] = {}
    for word, stem in sorted(support, key=lambda e: (-len(e[0]), e[1])):
        toxic, clean = support[word, stem]
        below = [e for e in kept if stem and e[0].startswith(word) and e != (word, stem)]
        if any(gain(kept[e]) >= 0.9 * gain((toxic, clean)) for e in below):
            continue
        for e in below:
            del kept[e]
        kept[word, stem] = (toxic, clean)
    return sorted(((w, s, t, c) for (w, s), (t, c) in kept.items()), key=lambda e: (-gain(e[2:]), e[0]))


def _fuzzy_shares(words: DataFrame, entries: list[Entry]) -> dict[int, float]:
    """Toxic share of the training texts whose words are one error away from an entry, per entry."""
    fixed = tuple(entries)

    def entry_of(batch: pa.Array) -> pa.Array:
        lexicon = _lexicon(fixed)
        hits = [lexicon.match(w) for w in batch.to_pylist()]
        return pa.array([h[0] if h and h[1] else None for h in hits], pa.int32())

    seen = (words.withColumn("entry", F.arrow_udf(entry_of, T.IntegerType())(F.col("word"))).filter("entry is not null")
            .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect())
    return {r["entry"]: (r["toxic"] + 0.6) / (r["toxic"] + r["clean"] * 4 + 1) for r in seen}


def score_toxicity(docs: DataFrame, entries: list[Entry], text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of every whole text in ``score_col``."""
    return docs.withColumn(score_col, scorer(entries)(F.col(text_col)))
