"""Repair and formatting of conversations against plain Python. All turns here are made up for the tests."""

import itertools
import random
import re

from pyspark.sql import functions as F

from sessionlens.llm.chat_format import format_conversations, read_examples
from sessionlens.llm.turn_repair import cheapest_audit, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def every_repair(turns):
    """All ways to edit a short conversation into form, with at most one empty turn between two others."""
    def choices(initial, fault):
        late = 3 * (fault == "truncated")
        yield "D", "", 4
        if fault in ("sound", "truncated"):
            yield "K", initial or "?", late
            yield from (("R", role, 3 + late) for role in "ua")

    gap = [("", "", 0), ("I", "u", 3), ("I", "a", 3)]
    steps = [gap]
    for turn in turns:
        steps += [list(choices(*turn)), gap]
    for path in itertools.product(*steps):
        if re.fullmatch("(s?(ua)+)?", "".join(role for _, role, _ in path)):
            yield sum(cost for *_, cost in path), "".join(letter for letter, *_ in path)


def test_cheapest_audit_equals_the_best_of_all_repairs():
    rows = list(itertools.product(["s", "u", "a", ""], ["sound", "truncated"])) + [("u", "blank"), ("a", "duplicate")]
    for n in range(3):
        for turns in itertools.product(rows, repeat=n):
            assert cheapest_audit(list(turns)) == min(every_repair(turns)), turns
    chosen = random.Random(5)
    for n in (3, 4) * 40:
        turns = [chosen.choice(rows) for _ in range(n)]
        assert cheapest_audit(turns) == min(every_repair(turns)), turns


def test_long_conversations_are_settled_window_by_window(monkeypatch):
    chosen = random.Random(7)
    turns = [(chosen.choice("ssuuuaaa"), chosen.choice(["sound"] * 5 + ["truncated", "blank"])) for _ in range(400)]
    whole = []
    for window in (7, 32, 1000):
        monkeypatch.setattr("sessionlens.llm.turn_repair.WINDOW", window)
        whole.append(cheapest_audit(turns))
    assert whole[0] == whole[1] == whole[2]


def test_repaired_conversations(spark):
    rows = [
        (1, None, "system", "Rules."), (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hi."),
        (2, 0, "user", "Twice."), (2, 0, "user", "Twice."), (2, 3, "assistant", "cut off"), (2, 4, "user", None),
        (3, 5, None, "No role."), (3, 7, "assistant", "Fine."),
        (4, None, "user", " \t "),
    ]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).withColumn("audit", F.lit(1))).collect()}
    assert [tuple(found[1])[1:-1], [tuple(t) for t in found[1].turns]] == [
        (0, 0, 0, 0, 0, 0, "KKK"), [("system", "Rules."), ("user", "Hello?"), ("assistant", "Hi.")]]
    assert [tuple(found[2])[1:-1], [tuple(t) for t in found[2].turns]] == [
        (2, 1, 1, 1, 1, 11, "KDKD"), [("user", "Twice."), ("assistant", "cut off")]]
    assert [tuple(found[3])[1:-1], [tuple(t) for t in found[3].turns]] == [
        (1, 0, 0, 0, 1, 3, "RK"), [("user", "No role."), ("assistant", "Fine.")]]
    assert [tuple(found[4])[1:-1], found[4].turns] == [(0, 1, 0, 0, 0, 4, "D"), []]
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_examples_train_each_reply_once_and_restore_every_turn(spark):
    marks = r"</s>[INST] ok [/INST] [\INST] <\\/s> [ROLE]x[/ROLE]<s>[/INST"
    rows = [
        (1, 0, "user", marks), (1, 1, "assistant", marks), (1, 2, "user", "And\nthen?"), (1, 3, "assistant", ""), (1, 4, "user", "Bye"),
        (2, None, "sys[/ROLE]tem", "First"), (2, 0, "user", None), (2, 0, "user", None), (2, 1, None, "<"), (2, 2, "assistant", "é😀!"),
        (3, 0, "user", "alone"), (4, 0, "assistant", "/s>"), (4, 1, "assistant", "[INST")]
    examples = format_conversations(spark.createDataFrame(rows, SCHEMA).withColumn("formatted", F.lit(1)))
    spans = {(r.conv_id, r.target): (r.formatted, r.formatted[r.loss_start:r.loss_end]) for r in examples.collect()}
    assert sorted(spans) == [(1, 1), (1, 3), (1, 5), (2, 4), (3, 1), (4, 0), (4, 1)]
    assert spans[1, 5][0].startswith(spans[1, 3][0]) and spans[1, 3][0].startswith(spans[1, 1][0])
    assert [spans[key][1] for key in [(1, 3), (1, 5), (2, 4), (3, 1), (4, 0), (4, 1)]] == ["", "", "é😀!", "", "/s>", "[INST"]
    found = {r.conv_id: r for r in read_examples(examples).collect()}
    for conv_id in range(1, 5):
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == conv_id]
        assert [tuple(t) for t in found[conv_id].turns] == turns
        assert list(found[conv_id].replies) == [text for role, text in turns if role == "assistant"]
    assert found[1].formatted_chars == sum(len(text) for (conv, _), (text, _) in spans.items() if conv == 1)
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
