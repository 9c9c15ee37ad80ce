"""Reports on whole document tables, column by column, against plain Python versions."""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib

import pytest
import xxhash

from dunlin.llm import exact_dedup, simhash

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def by_document(df) -> dict[int, dict]:
    rows = [row.asDict() for row in df.collect()]
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_frequent_texts_are_named_by_the_size_of_the_table():
    assert exact_dedup.support_for(0) == exact_dedup.support_for(10 ** 9) == 0.001
    assert exact_dedup.support_for(4 * 10 ** 9) == 0.00025
    assert exact_dedup.support_for(10 ** 12) == 0.0001


def test_long_texts_have_the_same_fingerprint_in_parts(monkeypatch):
    text = " ".join(f"w{i * i % 997}" for i in range(5000))
    whole = simhash.fingerprint_text(text)
    monkeypatch.setattr(simhash, "PART", 7)
    assert simhash.fingerprint_text(text) == whole
