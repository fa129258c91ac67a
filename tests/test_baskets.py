import random
from itertools import combinations

from emporia.plans import baskets


def test_pairs_match_a_plain_count(spark, monkeypatch):
    """Small orders, and one that is paired in parts."""
    monkeypatch.setattr(baskets, "PART_PRODUCTS", 7)
    rng = random.Random(1)
    rows = [(f"o{rng.randrange(40)}", f"p{rng.randrange(12)}") for _ in range(150)] + [("big", f"p{i}") for i in range(60)]
    rows += [(None, "p1"), ("o1", None), ("alone", None)]
    held = {}
    for order, product in rows:
        if order:
            held.setdefault(order, set()).update({product} - {None})
    count = lambda *products: sum(set(products) <= products_of for products_of in held.values())
    expected = {}
    for a, b in combinations(sorted({p for _, p in rows if p}), 2):
        if count(a, b):
            expected[a, b] = (count(a, b), count(a), count(b), count(a, b) * len(held) / (count(a) * count(b)))
    found = baskets.products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string")).collect()
    assert {(r.product_a, r.product_b): tuple(r[2:]) for r in found} == expected and len(found) == len(expected)
