"""Cuts by the skip list against a list of all units, and texts restored from what was made of them."""

from __future__ import annotations

import random
import re

from dunlin.llm import fill_middle
from tests.llm.rows import documents


def test_every_unit_is_found(monkeypatch):
    monkeypatch.setattr(fill_middle, "PIECE", 50)
    draw = random.Random(3)
    for size in (0, 1, 63, 64, 65, 5000):
        text = "".join(draw.choices(["word", "A", " ", "\n", "é", "\U0001f600", "9"], k=size))
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        index, at = fill_middle.UnitIndex(text), 0
        assert index.size == len(units)
        for rank, unit in enumerate([*units, ""]):
            assert index.place(rank) == at
            at += len(unit)


def test_texts_are_restored(spark):
    draw = random.Random(5)
    texts = ["", None, "a <P> mark", "<S", "S>", "ends with <", "one"] + [
        "".join(draw.choices(["word "] * 9 + ["<", "M>", "P>", "\r\n", "ü"], k=draw.randint(1, 90))) for _ in range(300)]
    rows = list(enumerate(texts))
    made = fill_middle.fill_middle(documents(spark, rows, clashing=True)).withColumn("again", fill_middle.restored("output", "form")).collect()
    assert {row["doc_id"]: row["again"] for row in made} == {i: text or "" for i, text in rows}
    forms = [row["form"] for row in made]
    assert forms.count("psm") > forms.count("spm") > 20 and forms.count("plain") > 20
    for row in made:
        marked = re.search("<[PSM]>", row["text"] or "")
        assert not (row["form"] != "plain" and (marked or not row["text"]))
        if row["form"] == "psm":
            prefix, middle = row["text"][:row["prefix_chars"]], row["text"][row["prefix_chars"]:][:row["middle_chars"]]
            assert row["output"].startswith(f"<P>{prefix}<S>") and row["output"].endswith(f"<M>{middle}")
