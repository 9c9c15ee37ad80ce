"""Shards along the curve, and the mix of sources, by their defining properties."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dunlin.llm import hilbert_shards, source_mix
from dunlin.operators.numbering import number_rows
from tests.llm.rows import documents


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2)])
def test_curve_visits_every_cell_by_steps_to_neighbours(spark, dimensions, bits):
    names = [f"c{i}" for i in range(dimensions)]
    cells = spark.createDataFrame(list(itertools.product(range(2 ** bits), repeat=dimensions)), ", ".join(f"{n} int" for n in names))
    rows = hilbert_shards.with_curve_index(cells, [F.col(n) for n in names], "at", bits).orderBy("at").collect()
    assert [row["at"] for row in rows] == list(range(2 ** (bits * dimensions)))
    for a, b in itertools.pairwise(rows):
        assert sum(abs(a[n] - b[n]) for n in names) == 1


def test_shards_are_even_and_narrow(spark):
    draw = random.Random(2)
    rows = [(i, draw.randrange(1000), draw.randrange(1000)) for i in range(1003)]
    df = spark.createDataFrame(rows, "id long, x long, y long")
    shards = defaultdict(list)
    for row in hilbert_shards.assign_shards(df, ["x", "y"], "id").collect():
        shards[row["shard"]].append(row)
    assert sorted(shards) == list(range(16))
    assert {len(rows) for rows in shards.values()} == {62, 63}
    for rows in shards.values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
    width = lambda rows, c: max(r[c] for r in rows) - min(r[c] for r in rows)
    assert sum(width(rows, "x") + width(rows, "y") for rows in shards.values()) / 32 < 450  # of 1000; random shards span all


def test_sources_with_a_common_beginning_are_kept_apart(spark):
    rows = [(i, "text", f"https://site{i % 16:02d}.example") for i in range(1600)]
    placed = hilbert_shards.assign_shards(documents(spark, rows), ["source"], "doc_id").collect()
    shards = defaultdict(set)
    for row in placed:
        shards[row["shard"]].add(row["source"])
    assert len(shards) == 16 and max(map(len, shards.values())) <= 2


def test_rows_are_numbered_within_groups(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["hot"] * 5 + ["b", None]), draw.randrange(20)) for _ in range(500)]
    groups = defaultdict(list)
    for row in number_rows(spark.createDataFrame(rows, "g string, v int"), ["g"], ["v"], "place").collect():
        groups[row["g"]].append((row["place"], row["v"]))
    assert Counter(g for g, _ in rows) == {g: len(found) for g, found in groups.items()}
    for found in groups.values():
        assert [place for place, _ in sorted(found)] == list(range(len(found)))
        assert [v for _, v in sorted(found)] == sorted(v for _, v in found)


def shared_out(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Targets by repeating: share, fix what is above its limit, share the rest."""
    weight = {source: weights[i % 3] for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


def test_targets_reshare_what_a_source_cannot_give(spark):
    draw = random.Random(6)
    for _ in range(4):
        sizes = {name: draw.choice([0, 1, 10, 500, 9000]) for name in ["a", "b", "c", "d", "e", "é", None]} | {"b": 700}
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {row["source"]: row["target"] for row in source_mix.source_targets(df).collect()}
        assert found == pytest.approx(shared_out(sizes))


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    draw = random.Random(8)
    rows = [(i, "w " * draw.randint(0, 60), draw.choice("aaaaaabcd")) for i in range(3000)]
    df = documents(spark, rows)
    mixed = source_mix.mix(df).collect()
    taken, target = Counter(), {}
    source = {i: s for i, _, s in rows}
    for row in mixed:
        assert row["copies"] <= 3
        taken[source[row["doc_id"]]] += row["copies"] * row["size"]
        target[source[row["doc_id"]]] = row["target"]
    assert taken == pytest.approx(target, rel=0.02)
    assert sorted(source_mix.mix(df.repartition(7)).collect()) == sorted(mixed)
    copies = {row["doc_id"]: row["copies"] for row in mixed if row["copies"]}
    assert Counter(row["doc_id"] for row in source_mix.mixed_rows(df).collect()) == copies


def test_short_documents_make_up_for_long_ones(spark):
    draw = random.Random(9)
    sources = [f"s{i}" for i in range(12)]
    rows = [(i, "w " * draw.randint(20, 60), sources[i % 12]) for i in range(1200)]
    rows += [(1200 + i, "w " * 2000, source) for i, source in enumerate(sources)]  # up to nine tenths of a target
    source = {i: s for i, _, s in rows}
    for seed in (1, 2):
        taken, target = Counter(), {}
        for row in source_mix.mix(documents(spark, rows), seed=seed).collect():
            taken[source[row["doc_id"]]] += row["copies"] * row["size"]
            target[source[row["doc_id"]]] = row["target"]
        assert taken == pytest.approx(target, rel=0.03)
