"""Removed passages against looking up every string of every document."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dunlin.llm import suffix_dedup
from tests.llm.rows import documents


def removed_bytes(rows: list[tuple], length: int) -> dict[int, tuple[bytes, list[int]]]:
    """Per key, the bytes that stay and the starts and ends of those that go."""
    first: dict[bytes, int] = {}
    for key, text in sorted(rows):
        body = text.encode()
        for i in range(len(body) - length + 1):
            first.setdefault(body[i:i + length], key)
    found = {}
    for key, text in rows:
        body, gone = text.encode(), set()
        for i in range(len(body) - length + 1):
            if first[body[i:i + length]] < key:
                gone.update(range(i, i + length))
        edges = [i for i in range(len(body) + 1) if (i in gone) != (i - 1 in gone)]
        found[key] = bytes(b for i, b in enumerate(body) if i not in gone), edges
    return found


def made_up_texts() -> list[str]:
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abcdeé\U0001f600", k=draw.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, line = prose(60), prose(9)[:45]
    texts = [passage, prose(30) + passage + prose(20), prose(10) + passage[30:130] + prose(40), "x" * 300, "x" * 80 + prose(20) + "x" * 49,
             "ab" * 90, "ba" * 60, "", passage[:49], passage[:20], prose(2000) + passage + "\n" + passage]
    texts += [prose(12) + line + prose(12) for _ in range(60)]  # a frequent line, shorter than what must agree
    return texts + [prose(50)] * 3


@pytest.mark.parametrize("group", [suffix_dedup.GROUP, 5])
def test_bytes_of_earlier_documents_go(spark, monkeypatch, group):
    monkeypatch.setattr(suffix_dedup, "GROUP", group)
    rows = list(enumerate(made_up_texts()))
    random.Random(1).shuffle(rows)
    want = removed_bytes(rows, suffix_dedup.LENGTH)
    found = suffix_dedup.remove_repeats(documents(spark, rows).repartition(3)).collect()
    assert {row["doc_id"]: (bytes(row["kept"]), list(row["removed"] or [])) for row in found} == want


def test_hash_collisions_remove_nothing(monkeypatch):
    monkeypatch.setattr(suffix_dedup.PrefixHashes, "of", lambda self, start, length: np.zeros(np.broadcast(start, length).shape, np.uint64))
    bodies = [b"same start " + bytes([65 + i]) * 60 for i in range(4)]
    assert not len(suffix_dedup.repeated_places(bodies, np.arange(4), 50)[0])


def test_null_and_shared_keys(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (1, text + " more of it"), (2, None), (None, "new " + text), (None, text)]
    found = suffix_dedup.remove_repeats(documents(spark, rows, clashing=True)).collect()
    assert sorted((row["doc_id"] or 99, bytes(row["kept"]).decode()) for row in found) == [
        (1, text), (1, text + " more of it"), (2, ""), (99, ""), (99, "new ")]
