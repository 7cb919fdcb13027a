"""Companion products against plain pair counting, with one order of very many products."""

import random
from collections import Counter
from itertools import permutations

from rupeelens.operators.baskets import bought_together


def test_pairs_equal_plain_counting(spark):
    rng = random.Random(2)
    orders = {f"O{n}": {f"P{rng.randint(0, 30):02}" for _ in range(rng.randint(1, 6))} for n in range(200)}
    orders["large"] = {f"P{n:02}" for n in range(90)}
    lines = [(o, p) for o, products in orders.items() for p in products for _ in range(rng.randint(1, 2))]
    found = bought_together(spark.createDataFrame([*lines, ("O1", None), ("single", "lonely")], "order_id string, product_id string"), block=7)

    held = Counter(p for products in orders.values() for p in products)
    pairs = Counter(pair for products in orders.values() for pair in permutations(products, 2))
    expected = {}
    for product in held:
        best = sorted((-n, companion) for (p, companion), n in pairs.items() if p == product)[:5]
        for rank, (n, companion) in enumerate(best, 1):
            expected[product, rank] = (companion, -n, round(-n * (len(orders) + 1) / (held[product] * held[companion]), 9))
    assert {(r.product_id, r.rank): (r.companion_id, r.baskets, round(r.lift, 9)) for r in found.collect()} == expected
