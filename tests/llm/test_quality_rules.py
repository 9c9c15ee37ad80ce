"""Measurements against a plain count, and policies applied to the ledger."""

from __future__ import annotations

import random
import re
from collections import Counter

from dunlin.llm import quality_rules
from tests.llm.rows import documents


def plain_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
            len(repeated), len(re.findall("[A-Z]", text)))


def test_measures_match_plain_counts():
    draw = random.Random(7)
    for _ in range(300):
        text = "".join(draw.choices(["a ", "b ", "é ", "#", "\n", "\r\n", "\x0b", "C", "\x1c"], k=draw.randint(0, 200)))
        assert quality_rules.measure_text(text) == plain_measures(text)


def test_policies_and_ablation_read_the_bits(spark):
    prose = " ".join(f"word{i}" for i in range(40))
    rows = [(1, prose), (2, "short"), (3, "#### " + prose.replace("word", "#")), (4, prose.upper()), (5, None)]
    ledger = quality_rules.with_ledger(documents(spark, rows), "text", "measured", "failures")
    kept = {name: {row["doc_id"] for row in ledger.where(quality_rules.passes("failures", name)).collect()}
            for name in quality_rules.POLICIES}
    assert kept == {"base": {1, 3, 4}, "prose-1": {1}}
    removed = {row["rule"]: (row["failed"], row["only"]) for row in quality_rules.ablation(ledger).collect()}
    assert removed == {"few_words": (2, 2), "repeated_passages": (0, 0), "symbols": (1, 1), "capitals": (1, 1), "repeated_lines": (0, 0)}
