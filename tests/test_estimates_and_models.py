"""Queries without reference SQL: checked against brute force, exact counts
or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from orderlens.jobs import analyses as jobs

from .conftest import data_dir
from .shop import item, order, write_tables


def _made_up_baskets(spark):
    """Eight orders over five products, plus a return, an orphan and a repeat."""
    content = [[1, 2, 3], [1, 2], [1, 2, 4], [2, 3], [1, 3], [1, 2, 3, 5], [4], [1, 2]]
    orders, items, next_item = [], [], 1
    for oid, products in enumerate(content, start=1):
        orders.append(order(oid, oid, "2025-01-01 00:00:00"))
        for p in products:
            items.append(item(next_item, oid, p, 1))
            next_item += 1
    items += [item(100, 1, 4, -1), item(101, 99, 1, 1), item(102, 99, 2, 1),
              item(1, 1, 1, 1)]
    return write_tables(spark, orders=orders, items=items), content


def test_frequent_itemsets_equal_brute_force(spark):
    folder, content = _made_up_baskets(spark)
    got = {tuple(r["items"]): r.freq for r in
           jobs.frequent_itemsets(spark, folder, min_support=0.25).collect()}
    need = math.ceil(0.25 * len(content))
    counts = Counter()
    for basket in content:
        for size in range(1, len(basket) + 1):
            counts.update(itertools.combinations(sorted(basket), size))
    expected = {s: n for s, n in counts.items() if n >= need}
    assert got == expected


def test_association_rules_equal_brute_force(spark):
    folder, content = _made_up_baskets(spark)
    rules = {(tuple(r.antecedent), r.consequent): (r.confidence, r.lift, r.support)
             for r in jobs.association_rules(spark, folder, 0.25, 0.5).collect()}
    n = len(content)
    counts = Counter()
    for basket in content:
        for size in range(1, len(basket) + 1):
            counts.update(itertools.combinations(sorted(basket), size))
    frequent = {s: c for s, c in counts.items() if c >= math.ceil(0.25 * n)}
    expected = {}
    for itemset, freq in frequent.items():
        if len(itemset) < 2:
            continue
        for c in itemset:
            a = tuple(x for x in itemset if x != c)
            conf = freq / frequent[a]
            if conf >= 0.5:
                expected[(a, c)] = (conf, conf * n / frequent[(c,)], freq / n)
    assert rules.keys() == expected.keys()
    for key, values in expected.items():
        assert all(math.isclose(x, y) for x, y in zip(rules[key], values))


def test_bundles_are_components_of_frequent_pairs(spark):
    folder = data_dir("sf0.01")
    pairs = jobs.product_pairs(spark, folder).filter("times_bought_together >= 5").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for p in pairs:
        ra, rb = find(p.product_a), find(p.product_b)
        parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for p in pairs for x in (p.product_a, p.product_b)}
    root = {x: find(x) for x in nodes}
    sizes = Counter(root.values())
    got = {r.product_id: (r.component_id, r.component_size) for r in
           jobs.product_bundle_components(spark, folder).collect()}
    assert got == {x: (root[x], sizes[root[x]]) for x in nodes}
