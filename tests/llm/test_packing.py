"""Packed sequences against the tokenizer's own ids, and the plan's use of all pieces."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from dunlin.llm import packing
from tests.llm.rows import documents


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_piece_once(seed):
    draw = random.Random(seed)
    capacity = draw.choice([16, 100, 2048])
    counts = Counter(draw.randint(1, capacity) for _ in range(draw.choice([1, 50, 3000])))
    plan = packing.plan_sequences(dict(counts), capacity)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= capacity and times > 0
        for length in lengths:
            used[length] += times
    assert used == counts


def test_exact_complements_fill_sequences():
    assert packing.plan_sequences({70: 2, 30: 2}, 100) == [((70, 30), 2)]
    assert packing.plan_sequences({60: 1, 25: 1, 15: 1, 38: 1}, 100) == [((60, 25, 15), 1), ((38,), 1)]
    assert packing.plan_sequences({50: 1, 20: 2, 10: 1, 45: 1}, 100)[0] == ((50, 20, 20, 10), 1)


def test_pieces_hold_the_tokenizers_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True  # a special token's name in a text is text
    draw = random.Random(1)
    alphabet = ["the ", "cat", "'s ", "Über", "12", " \n", "  ", "\t", "#!", "漢字", "\U0001f600", "a", "<|endoftext|>"]
    texts = [(i, "".join(draw.choices(alphabet, k=draw.choice([0, 5, 300, 9000])))) for i in range(60)]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack(documents(spark, texts), "doc_id", "text", packing.default_ranks()).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    for i, text in texts:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for number, row in enumerate(sorted(pieces[i], key=lambda r: r["piece"])):
            assert (row["piece"], row["start"]) == (number, at)
            assert row["length"] == 2048 or number == 0
            at += row["length"]
            assert row["ids_crc32"] == zlib.crc32(ids[row["start"]:at].tobytes())
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for row in sorted(rows, key=lambda r: r["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at <= 2048
