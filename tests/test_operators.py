"""Distributed operators equal the plain (single-partition) window versions."""

from __future__ import annotations

import random

from orderlens.operators import (connected_components
                                 
                                 )


def _random_rows(n=400, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.35 else rnd.randint(2, 30)  # key 1 is hot
        value = rnd.choice([None, 0, 5, 5, 7, 10, rnd.randint(-50, 50)])
        rows.append((i, key, value))
    return rows


def test_connected_components_against_brute_force(spark):
    rnd = random.Random(6)
    edges = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(45)]
    edges += [(100 + i, 101 + i) for i in range(20)]  # a long chain
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges if e[0] != e[1] for n in e}
    expected = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    assert got == expected


def test_results_do_not_depend_on_the_partition_count(spark):
    from orderlens.jobs import analyses as jobs

    from .conftest import data_dir
    folder = data_dir("odd")
    results = []
    for partitions in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append([
                sorted(map(tuple, jobs.customer_value_quartiles(spark, folder).collect())),
                sorted(map(tuple, jobs.revenue_concentration(spark, folder).collect())),
                sorted(map(tuple, jobs.order_gap_risk(spark, folder).collect()),
                       key=lambda r: r[0])])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
