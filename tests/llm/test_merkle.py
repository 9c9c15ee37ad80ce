"""Proofs against a tree that is built level by level in plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from dunlin.llm import merkle
from tests.llm.rows import documents

FIELDS = ["doc_id", "source", "text"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_addresses_fill_a_block_and_keep_subtrees_together():
    for levels in range(1, 7):
        places = [merkle.address(depth, np.arange(3 ** depth), levels) for depth in range(levels)]
        assert sorted(np.concatenate(places)) == list(range(merkle.nodes_in(levels)))
    assert sorted([merkle.address(d, np.array([1]) * 3 ** (d - 2) + k, 4)[0] for d, k in [(2, 0), (3, 0), (3, 1), (3, 2)]]) == [8, 9, 10, 11]


def test_proofs_lead_to_the_root(spark):
    draw = random.Random(4)
    rows = [(i, f"text {i}", draw.choice(["hot"] * 20 + [f"s{k}" for k in range(12)] + [None, "é"])) for i in range(300)]
    rows += [(7, "text 7", rows[7][2]), (None, None, "s1")]
    df = documents(spark, rows).withColumn("leaf", merkle.row_digest(FIELDS))
    groups: dict = {}
    for i, text, source in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(source, []).append(leaf(i, source, text))
    subroots = {source: root_of(nodes) for source, nodes in groups.items()}
    root = root_of([subroots[s] for s in sorted(groups, key=lambda s: (s is not None, (s or "").encode()))])
    # Low blocks, so that there are several layers of them, also over the sources.
    proven = merkle.prove(df, height=2).withColumn("folded", merkle.folded("leaf", "path")).withColumn(
        "wrong", merkle.folded(F.sha2("text", 256), "path")).collect()
    assert len(proven) == len(rows)
    for row in proven:
        assert row["leaf"] == leaf(row["doc_id"], row["source"], row["text"])
        assert (row["subroot"], row["root"], row["folded"]) == (subroots[row["source"]], root, root)
        assert row["wrong"] != root


def test_one_row_is_its_own_root(spark):
    row, = merkle.prove(documents(spark, [(1, "only")]).withColumn("leaf", merkle.row_digest(FIELDS))).collect()
    assert row["root"] == row["subroot"] == row["leaf"] and row["path"] == []
