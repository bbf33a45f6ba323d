"""Graph, median and near-duplicate operators checked against brute-force versions on small inputs."""

import random
import statistics

import numpy as np
from pyspark.sql.classic.dataframe import DataFrame

from filingscope.operators.graph import connected_components, star_edges, weighted_pagerank_bipartite
from filingscope.operators.stats import filing_amount_anomalies, grouped_median, median_and_mad


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    groups = [(g, rng.randrange(60)) for g in range(40) for _ in range(rng.randrange(1, 4))]
    members = spark.createDataFrame(groups, "grp long, node long").distinct()
    nodes = spark.createDataFrame([(i,) for i in range(70)], "node long")
    got = {r.node: (r.component, r.size) for r in connected_components(nodes, star_edges(members, ["grp"])).collect()}
    parent = list(range(70))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_group = {}
    for g, n in set(groups):
        by_group.setdefault(g, []).append(n)
    for ns in by_group.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            parent[max(a, b)] = min(a, b)
    comps = {}
    for i in range(70):
        comps.setdefault(find(i), []).append(i)
    expected = {i: (min(c), len(c)) for c in comps.values() for i in c}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(3)
    rows = sorted({(g, rng.randrange(12)) for g in range(15) for _ in range(rng.randrange(1, 4))})
    nodes = list(range(14))  # nodes 12 and 13 are in no group: dangling
    memberships = spark.createDataFrame(rows, "group long, node long")
    got = {r.node: r.score for r in weighted_pagerank_bipartite(
        memberships, spark.createDataFrame([(n,) for n in nodes], "node long")).collect()}
    n = len(nodes)
    w = np.zeros((n, n))
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for vs in groups.values():
        for a in vs:
            for b in vs:
                if a != b:
                    w[a, b] += 1
    pr = np.full(n, 1.0 / n)
    out = w.sum(axis=1)
    for _ in range(2000):
        dangling = pr[out == 0].sum()
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += pr[u] * w[u] / out[u]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - pr).max() < 1e-13:
            pr = new
            break
        pr = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - pr[v]) < 1e-9


def test_exact_median_under_skew(spark):
    rng = random.Random(11)
    rows = [(0, float(rng.randrange(1000))) for _ in range(5001)]  # one hot group
    rows += [(1, float(v)) for v in (5, 1, 9, 3)] + [(2, 4.0)] + [(3, 2.0)] * 7 + [(3, 100.0)]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r.k: r.median for r in grouped_median(df, ["k"], "v").collect()}
    for k in (0, 1, 2, 3):
        assert got[k] == statistics.median([v for kk, v in rows if kk == k])
    mads = {r.k: r.mad for r in median_and_mad(df, ["k"], "v").collect()}
    for k in (0, 1, 3):
        vals = [v for kk, v in rows if kk == k]
        m = statistics.median(vals)
        assert mads[k] == statistics.median([abs(v - m) for v in vals])


def test_pagerank_of_a_long_chain_takes_few_passes(spark, monkeypatch):
    """Spreading again and again takes about a hundred passes here; each writes the ranks once."""
    written, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *args, **more: written.append(1) or checkpoint(df, *args, **more))
    pairs = [(i, i + j) for i in range(39) for j in range(2)] + [(100 + i, i) for i in range(0, 39, 3)]
    scores = weighted_pagerank_bipartite(spark.createDataFrame(pairs, "group long, node long"), spark.range(40).withColumnRenamed("id", "node"))
    assert abs(sum(r.score for r in scores.collect()) - 1) < 1e-7
    assert len(written) < 50


def test_steps_of_the_anomalies_do_not_meet_in_one_task(spark):
    """Each sort and aggregate of a task holds a buffer of its own."""
    amounts = [(str(i), i % 2, 1000.0 * (100 if i == 7 else 1) + i, None) for i in range(40)]
    flagged = filing_amount_anomalies(spark.createDataFrame(amounts, "filing_uuid string, registrant_id long, income double, expenses double"))
    assert [r.filing_uuid for r in flagged.collect()] == ["7"]
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Aggregate(") + plan.count("Sort [") < 12
