"""Fingerprints, links and components against comparing all pairs."""

from __future__ import annotations

import itertools
import random

import xxhash

from dunlin.llm import simhash
from dunlin.llm.components import smallest_reachable
from tests.llm.rows import documents


def components(pairs, nodes):
    root = {n: n for n in nodes}
    for a, b in pairs:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = {n: new if r == old else r for n, r in root.items()}
    return root


def test_fingerprint_counts_bits_of_shingle_hashes():
    words = "The cat sat on the mat the cat sat".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint_text("The cat\tsat on  the mat\nthe CAT sat") % 2 ** 64 == expected
    assert simhash.fingerprint_text("One two") % 2 ** 64 == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint_text(" ") == simhash.fingerprint_text(None) == 0


def test_some_mask_leaves_out_any_few_bits():
    for distance, level in itertools.product((1, 2, 3), (0, 1)):
        masks = simhash.covering_masks(distance, level)
        for bits in itertools.combinations(range(0, 64, 3 if distance == 3 else 1), distance):
            assert any(not any(mask >> bit & 1 for bit in bits) for mask in masks)


def test_links_connect_what_comparing_all_pairs_connects(spark):
    draw = random.Random(5)
    values = {0, -1}
    for center in (draw.getrandbits(64) for _ in range(12)):
        for _ in range(25):  # chains of small steps, so most buckets overflow and are divided
            center ^= sum(1 << bit for bit in draw.sample(range(64), draw.randint(1, 4)))
            values.add(center - 2 ** 64 if center >> 63 else center)
    values = sorted(values)
    near = [(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) % 2 ** 64).bit_count() <= 3]
    df = spark.createDataFrame([(v,) for v in values], "value long")
    for bucket in (4, 1024):
        links = [tuple(row) for row in simhash.fingerprint_links(df, 3, bucket).collect()]
        assert set(map(frozenset, links)) <= set(map(frozenset, near))
        assert components(links, values) == components(near, values)


def test_long_chain_and_star_reach_their_smallest_node(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200)]
    found = dict(map(tuple, smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {300: 200}


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text + " more"), (8, "another text altogether"), (4, None), (2, "")]
    kept = simhash.keep_one_of_each(documents(spark, rows)).collect()
    assert sorted(row["doc_id"] for row in kept) == [2, 3, 8]
