"""Products bought by the same users, against a plain count of every pair."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

from dunlin.operators import commerce


def test_baskets_of_any_size_are_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(commerce, "PRODUCTS_PER_PART", 5)
    monkeypatch.setattr(commerce, "PAIRS_PER_TASK", 100)
    # Made-up purchases: one user with 60 products, many with few, and products that only one user bought.
    bought = {(1, item) for item in range(60)} | {(user, user * step % 83) for user in range(2, 40) for step in range(1, 2 + user % 6)}
    bought |= {(user, 1000 - user) for user in range(2, 40, 3)}
    log = spark.createDataFrame([(user, item, "2") for user, item in bought], "user_id long, item_id long, action string")
    baskets, buyers, expected = defaultdict(set), Counter(), set()
    for user, item in bought:
        baskets[user].add(item)
    for items in baskets.values():
        buyers.update(permutations(items, 2))
    others = defaultdict(list)
    for (item, other), count in buyers.items():
        others[item].append((-count, other))
    for item, found in others.items():
        expected |= {(item, rank, other, -count) for rank, (count, other) in enumerate(sorted(found)[:4], 1)}
    rows = commerce.bought_together(log, 4).collect()
    assert len(rows) == len(expected) and {tuple(row) for row in rows} == expected
