"""Row-wise corpus operators against plain Python on small made-up texts."""

import hashlib
import os
import random
import re
from itertools import product

import numpy as np
import pytest

from sessionlens.llm import bpe, decontamination, license_scan, pii, quality, toxicity

ODD_TEXTS = [None, "", " \n\t ", "one", "x" * 20_000, "In. " * 3_000]


def docs(spark, texts, first=0):
    """Documents with an extra column whose name clashes with those that operators add."""
    rows = [(i + first, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, found string")


def test_leaks_are_found_also_when_reordered(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    words = item.split()
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    swapped = "so " + " ".join(words[6:]).upper() + "! and then " + " ".join(words[:6])
    table = docs(spark, [item, swapped, "alpha beta gamma delta something else entirely here", item, *ODD_TEXTS])
    found = {r.doc_id: (r.item_id, r.coverage, r.n_tiles) for r in decontamination.find_leaks(table, benchmark).collect()}
    assert found == {0: (7, 1.0, 1), 1: (7, 1.0, 2), 3: (7, 1.0, 1)}
    in_blocks = decontamination.find_leaks(table, benchmark, block_words=2).collect()
    assert sorted(r.doc_id for r in in_blocks) == [0, 1, 3]
    kept = decontamination.without_leaks(table, benchmark)
    assert kept.columns == table.columns and kept.count() == len(ODD_TEXTS) + 1
    assert decontamination.find_leaks(table, benchmark.limit(0)).count() == 0


def common_runs(text, item, least):
    """Maximal common runs of two lists of words, by comparing every pair of places."""
    for a, b in product(range(len(text)), range(len(item))):
        if text[a] == item[b] and not (a and b and text[a - 1] == item[b - 1]):
            n = next(n for n in range(1, len(item) + 1) if a + n == len(text) or b + n == len(item) or text[a + n] != item[b + n])
            if n >= least:
                yield a, b, n


def test_leaks_equal_a_comparison_of_all_places():
    rnd = random.Random(1)
    for trial in range(200):
        some = lambda most: rnd.choices("ab" if trial % 2 else "abcdefgh", k=rnd.randint(0, most))
        items = [some(25) for _ in range(4)]
        texts = [some(40) + items[n] + ["z"] + items[3][:9] for n in range(3)]
        index = decontamination.ItemIndex([(n, " ".join(words)) for n, words in enumerate(items)], 3)
        leaks = decontamination._leaks_of(index, [" ".join(words) for words in texts], 0.5)
        for text, found in zip(texts, leaks):
            tiles = {n: decontamination.greedy_tiles(list(common_runs(text, item, 3)), len(item), 3) for n, item in enumerate(items)}
            matched = {n: sum(size for *_, size in t) for n, t in tiles.items() if t}
            want = {n: m for n, m in matched.items() if m >= 0.5 * len(items[n])}
            assert {leak["item_id"]: leak["n_matched"] for leak in found} == want


def test_leaks_in_one_word_repeated():
    index = decontamination.ItemIndex([(1, "a " * 300), (2, "a " * 150 + "b c d e f g h i j k " * 10)], 5)
    [found] = decontamination._leaks_of(index, ["a " * 500_000], 0.5)
    assert [(leak["item_id"], leak["n_matched"]) for leak in found] == [(1, 300), (2, 150)]


def test_tiles_do_not_overlap():
    tiles = decontamination.greedy_tiles([(0, 0, 8), (20, 4, 9), (40, 0, 5)], 13, 5)
    assert tiles == [(20, 4, 9)]


def test_altered_license_notices(spark):
    long = dict(enumerate(license_scan.TEMPLATES))[1][1]
    table = docs(spark, ["Text before. " * 40 + "Released under the MIT License. And after.", "foo " * 33 + long + " bar" * 50,
                         "released under a license", *ODD_TEXTS])
    found = {(r.doc_id, r.license) for r in license_scan.scan_licenses(table).collect()}
    assert found == {(0, "MIT"), (1, "Apache-2.0")}


def test_license_notices_under_five_words():
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    texts = ["All rights reserved.", "foo " * 50 + "ALL RIGHTS, reserved" + " bar" * 9, "all rights", "reserved", "all rights are reserved", *ODD_TEXTS]
    found = [[(n["license"], n["first_word"]) for n in notices] for notices in license_scan.find_notices(index, texts, 0.8)]
    name = "LicenseRef-All-Rights-Reserved"
    assert found == [[(name, 0)], [(name, 50)], *[[]] * (3 + len(ODD_TEXTS))]


def test_shortened_license_notices_are_retrieved():
    rnd = random.Random(7)
    some = lambda n: [f"w{rnd.getrandbits(40)}" for _ in range(n)]
    templates = [some(21) for _ in range(400)]
    texts = [" ".join(some(80) + words[:18] + some(rnd.randint(60, 99))) for words in templates for _ in range(15)]
    index = license_scan.TemplateIndex(tuple(("made up", " ".join(words)) for words in templates))
    assert sum(map(bool, license_scan.find_notices(index, texts, 0.8))) >= len(texts) - 3


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, match):
    digits = re.sub(r"\D", "", match)
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in doubled) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in match.split(".")), "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_spans_equal_plain_search(spark):
    rnd = random.Random(5)  # the values below are made up for the test
    parts = ["a", "b.c", "@", "1", "4111 1111 1111 1111", "+1 (555) 010-9999", "1.2.3.4", "255.256.1.1", ".", "-", " ", "_", "é", "🎉", "a@b.co"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 14))) for _ in range(2_000)] + ODD_TEXTS + ["a@b" + ".c" * 50_000, "1 " * 50_000]
    for row, text in zip(sorted(pii.summarize_personal_data(docs(spark, texts)).collect(), key=lambda r: r.doc_id), texts):
        spans = ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0]))
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_places_of_very_many_addresses(spark):
    text = "a@b.co é " * 100_000  # made up for the test
    [row] = pii.summarize_personal_data(docs(spark, [text])).collect()
    assert row.spans == ",".join(f"email:{i}:{i + 6}" for i in range(0, len(text), 9))


def test_words_on_either_side_decide_on_access_tokens(spark):
    value = "0123456789abcdef" * 2  # made up for the test
    texts = [f'token = "{value}"', f"{value} is the password", f"commit {value}", "secret " + "abcdefgh" * 4, f"keytoken {value}", f"token {'. ' * 30}{value}"]
    rows = sorted(pii.summarize_personal_data(docs(spark, texts)).collect(), key=lambda r: r.doc_id)
    secrets = [[s for s in r.spans.split(",") if s.startswith("secret")] for r in rows]
    assert secrets == [["secret:9:41"], ["secret:0:32"], [], [], [], []]
    assert rows[0].scores[-1] == pytest.approx(0.65) and rows[0].n_ip == 0
    assert [r.text for r in pii.redact_personal_data(docs(spark, texts[:3])).sort("doc_id").collect()] == [
        'token = "<SECRET>"', "<SECRET> is the password", texts[2]]


def test_masking_personal_data(spark):
    masked = pii.redact_personal_data(docs(spark, ["a@b.co or DE89 3704 0044 0532 0130 00 at 1.2.3.4, 999.1.1.1", None])).collect()
    assert [r.text for r in masked] == ["<EMAIL> or <IBAN> at <IP>, 999.1.1.1", None]


def test_automaton_accepts_one_error():
    lexicon = toxicity.FuzzyLexicon([("moron", False, 0.9, 0.6), ("abc", False, 0.9, 0.6), ("lowei", True, 0.9, 0.6)])
    found = {w: lexicon.match(w) for w in ("moron", "mor0n", "mron", "moroon", "mroon", "morons", "abc", "abd", "loweixyz", "", "lexicon")}
    assert found == {"moron": (0, 0), "mor0n": (0, 1), "mron": (0, 1), "moroon": (0, 1), "mroon": None, "morons": (0, 1), "abc": (1, 0),
                     "abd": None, "loweixyz": (2, 0), "": None, "lexicon": None}


def test_quoted_terms_weigh_less():
    lexicon = toxicity.FuzzyLexicon([("moron", False, 0.99, 0.6)])
    assert toxicity.score_text(lexicon, 'they wrote "moron" on it') < 0.5 <= toxicity.score_text(lexicon, "you moron")
    assert toxicity.score_text(lexicon, None) == toxicity.score_text(lexicon, "") == pytest.approx(toxicity.BASE_SCORE)


def test_lexicon_generalizes_to_unseen_texts(spark):
    rnd = random.Random(2)
    vocabulary = ["".join(rnd.choices("aeinrst", k=5)) for _ in range(400)]
    texts = [" ".join(rnd.choices(vocabulary, k=40) + (["vilword"] * 2 if i % 4 == 0 else []) + rnd.choices(vocabulary, k=9)) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(None, 1)], "doc_id bigint, toxic int")
    table = docs(spark, texts + ODD_TEXTS)
    entries = toxicity.learn_lexicon(table, labels)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(table, entries).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(120, 240))
    assert toxicity.learn_lexicon(table, labels.limit(0)) == []


def test_terms_that_clean_texts_quote_stay_in_the_lexicon(spark):
    rnd = random.Random(6)  # all words are made up for the test
    vocabulary = ["".join(rnd.choices("aeinrst", k=5)) for _ in range(400)]
    use = ["vilword", '"vilword"', "plain", "“such vilword”"]
    texts = [" ".join([*rnd.choices(vocabulary, k=20), use[i % 4], *rnd.choices(vocabulary, k=20)]) for i in range(240)]
    texts[1] = texts[1].replace('"', "")
    table = docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id bigint, toxic int")
    entries = toxicity.learn_lexicon(table, labels)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(table, entries).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(120, 240))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tokens_equal_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer

    other, codec, rnd = Tokenizer.from_str(vocabulary), bpe.Codec(vocabulary, long_piece=64), random.Random(1)
    parts = ["abcdefghij", "é日本語ß", "0123٣", "!?'.-", "  \n\t", "the tion's ", "🎉", "aaaa"]
    for _ in range(500):
        text = "".join(rnd.choice(["".join(rnd.choices(rnd.choice(parts), k=rnd.choice([1, 9, 300]))), "<|endoftext|>"]) for _ in range(5))
        ids = codec.encode(text)
        assert ids == other.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_token_round_trip_of_odd_rows(spark, vocabulary):
    rows = bpe.decode(bpe.encode(docs(spark, ODD_TEXTS), vocabulary), vocabulary).collect()
    assert [r.decoded for r in rows] == [t or "" for t in ODD_TEXTS] and rows[0].ids == []


def test_counted_properties():
    text = "a b c d e f g h\na b c d e f g h\n#x| \n\n é"
    row = dict(zip(quality.FEATURES, quality.count_features(text)))
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (18, 20, 2, 1, 16)
    assert set(quality.count_features(None)) == {0}


def test_junk_is_rejected_without_labels(spark):
    rnd = random.Random(4)
    words = ["".join(rnd.choices("aeinrstlo", k=rnd.randint(2, 9))) for _ in range(500)]
    texts = [" ".join(w + ("%%%" if i % 10 == 0 else "") for w in rnd.choices(words, k=90)) for i in range(300)]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs(spark, texts + ODD_TEXTS).drop("found")).collect()}
    assert all(kept[i] == (i % 10 != 0) for i in range(300)) and not any(kept[i] for i in range(300, 300 + len(ODD_TEXTS)))
    assert quality.judge_quality(docs(spark, ["x"]).limit(0)).count() == 0


def test_posteriors_follow_reliable_rules():
    patterns = np.array([[2, 2, 2], [0, 0, 2], [0, 0, 0], [1, 1, 1]])
    good = quality.estimate_posteriors(patterns, np.array([900.0, 60.0, 30.0, 10.0]))
    assert good[0] > 0.9 and good[1] < 0.5 and good[2] < 0.1
