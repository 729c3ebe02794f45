"""Graph and rating jobs against brute-force versions on small made-up results."""

import random
from collections import defaultdict

import numpy as np

from pitlane.operators.graph import connected_components, finish_order_pagerank
from pitlane.operators.rating import elo_ratings


def _placings(seed=3, races=30, drivers=12):
    rnd = random.Random(seed)
    rows = []
    for race in range(1, races + 1):
        field = rnd.sample(range(1, drivers + 1), rnd.randint(1, 8))
        for pos, d in enumerate(field, 1):
            rows.append((race, d, pos if rnd.random() > 0.1 else pos - 1))
    return rows


def test_pagerank_matches_power_iteration(spark, scratch):
    rows = _placings()
    df = spark.createDataFrame(rows, "race_id BIGINT, driver_id BIGINT, position_order INT")
    got = {r["driver_id"]: r["pagerank"] for r in finish_order_pagerank(df, scratch).collect()}
    nodes = sorted({d for _, d, _ in rows})
    idx = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    by_race = defaultdict(list)
    for r, d, p in rows:
        by_race[r].append((d, p))
    for lst in by_race.values():
        for a, pa in lst:
            for b, pb in lst:
                if pb < pa:
                    w[idx[a], idx[b]] += 1
    out = w.sum(1)
    p = np.full(n, 1 / n)
    for _ in range(2000):
        x = np.where(out > 0, p / np.where(out > 0, out, 1), 0)
        p = 0.15 / n + 0.85 * (x @ w + p[out == 0].sum() / n)
    assert max(abs(got[d] - p[idx[d]]) for d in nodes) < 1e-8


def test_components_match_union_find(spark, scratch):
    rnd = random.Random(9)
    members = [(rnd.randint(1, 40), rnd.randint(1, 25)) for _ in range(60)]
    df = spark.createDataFrame(members, "node BIGINT, group BIGINT")
    got = {r["node"]: (r["component_id"], r["component_size"])
           for r in connected_components(df, scratch).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    groups = defaultdict(list)
    for node, g in members:
        groups[g].append(node)
        find(node)
    for lst in groups.values():
        for o in lst[1:]:
            a, b = find(lst[0]), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for v in parent:
        comps[find(v)].append(v)
    assert got == {v: (min(c), len(c)) for c in comps.values() for v in c}


def test_elo_matches_sequential_fold(spark, scratch):
    rows = _placings(seed=4, races=20, drivers=8)
    full = [(2000 + r // 7, r % 7, r, d, p) for r, d, p in rows]
    df = spark.createDataFrame(full, "race_year INT, round INT, race_id BIGINT, driver_id BIGINT, "
                                     "po INT")
    got = {r["driver_id"]: (r["rating"], r["races_rated"]) for r in
           elo_ratings(df, scratch).collect()}
    rating = defaultdict(lambda: 1500.0)
    rated = defaultdict(int)
    races = defaultdict(list)
    for y, rd, rid, d, p in full:
        races[(y, rd, rid)].append((d, p))
    for key in sorted(races):
        lst = races[key]
        if len(lst) < 2:
            continue
        pre = {d: rating[d] for d, _ in lst}
        for i, pi in lst:
            s = sum((1.0 if pi < pj else 0.5 if pi == pj else 0.0)
                    - 1 / (1 + 10 ** ((pre[j] - pre[i]) / 400)) for j, pj in lst if j != i)
            rating[i] = pre[i] + 32 / (len(lst) - 1) * s
            rated[i] += 1
    assert set(got) == set(rated)
    for d in rated:
        assert abs(got[d][0] - rating[d]) < 1e-9 and got[d][1] == rated[d]
