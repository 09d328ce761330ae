"""Flow-network jobs against brute-force versions computed in plain Python."""

from collections import defaultdict

import numpy as np
import pytest

from careflow.operators import network as N
from careflow.plans import network as jobs
from careflow.plans.analyses import default_cohort
from careflow.plans.analyses_sql import COHORT
from tests.compare import duckdb_result

EDGES_SQL = COHORT + """
SELECT origin AS src, destination AS dst, count(*) AS w FROM cohort WHERE is_migrant GROUP BY 1, 2"""


@pytest.fixture(scope="module")
def edges(sf0001):
    return [tuple(r) for r in duckdb_result(sf0001, EDGES_SQL).itertuples(index=False)]


def brute_pagerank(edges, d=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for a, _, w in edges:
        out[a] += w
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[c]] for c in nodes if out[c] == 0)
        nxt += d * dangling / n
        for a, b, w in edges:
            nxt[idx[b]] += d * r[idx[a]] * w / out[a]
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    return {c: r[idx[c]] for c in nodes}


def test_pagerank_matches_power_iteration(spark, sf0001, edges):
    got = {r["code"]: r for r in jobs.hub_pagerank(spark, sf0001).collect()}
    expected = brute_pagerank(edges)
    assert set(got) == set(expected)
    assert abs(sum(r["rank"] for r in got.values()) - 1.0) < 1e-9
    for code, rank in expected.items():
        assert abs(got[code]["rank"] - rank) < 1e-9
    inw = defaultdict(int)
    for _, b, w in edges:
        inw[b] += w
    assert all(got[c]["in_weight"] == inw[c] for c in got)


def test_pagerank_small_graph_with_dangling_node_and_cycle(spark):
    edges = [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("d", "a", 2)]
    frame = spark.createDataFrame(edges, "src string, dst string, w long")
    got = {r["code"]: r["rank"] for r in N.pagerank(frame).collect()}
    expected = brute_pagerank(edges)
    for code in expected:
        assert abs(got[code] - expected[code]) < 1e-9


def brute_components(edges, min_weight=20):
    both = defaultdict(int)
    for a, b, w in edges:
        if a != b:
            both[(min(a, b), max(a, b))] += w
    links = [k for k, w in both.items() if w >= min_weight]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    degree = defaultdict(int)
    for a, b in links:
        degree[a] += 1
        degree[b] += 1
    return {x: (min(g), len(g), degree[x]) for g in groups.values() for x in g}


@pytest.mark.parametrize("tables", ["sf0001", "sf001"])
def test_components_match_union_find(spark, request, tables):
    base = request.getfixturevalue(tables)
    edges = [tuple(r) for r in duckdb_result(base, EDGES_SQL).itertuples(index=False)]
    got = {r["code"]: (r["component"], r["size"], r["links"]) for r in jobs.flow_components(spark, base).collect()}
    assert got == brute_components(edges)


TOPS_SQL = COHORT + """
SELECT origin, destination, count(*) AS c FROM cohort WHERE origin IS NOT NULL GROUP BY 1, 2"""


def brute_hierarchy(pairs):
    best = {}
    origins = set()
    for o, d, c in pairs:
        origins.add(o)
        if d is None:
            continue
        cur = best.get(o)
        if cur is None or c > cur[1] or (c == cur[1] and d < cur[0]):
            best[o] = (d, c)
    top = {o: v[0] for o, v in best.items()}
    out = {}
    for o in origins:
        path, seen, c = [o], {o: 0}, o
        while True:
            nxt = top.get(c)
            if nxt is None or nxt == c:
                root = c
                break
            if nxt in seen:
                cycle = path[seen[nxt]:]
                root = min(cycle)
                break
            seen[nxt] = len(path)
            path.append(nxt)
            c = nxt
        out[o] = (top.get(o), root, path.index(root) if root in path else len(path))
    return out


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_hub_hierarchy_matches_pointer_walk(spark, request, tables):
    base = request.getfixturevalue(tables)
    pairs = [tuple(None if v != v else v for v in r) for r in duckdb_result(base, TOPS_SQL).itertuples(index=False)]
    got = {r["origin"]: (r["top_destination"], r["root"], r["depth"]) for r in jobs.hub_hierarchy(spark, base).collect()}
    assert got == brute_hierarchy(pairs)


def test_hub_hierarchy_cycle_root_is_smallest_code(spark):
    # Made-up referral pattern: x -> y -> z -> y forms a cycle {y, z}; w -> x.
    flows = spark.createDataFrame(
        [("x", "y"), ("y", "z"), ("z", "y"), ("w", "x"), ("q", None)], "origin string, destination string"
    )
    got = {r["origin"]: tuple(r)[1:] for r in N.hub_hierarchy(N.top_destinations(flows)).collect()}
    assert got == {"x": ("y", "y", 1), "y": ("z", "y", 0), "z": ("y", "y", 1), "w": ("x", "y", 2), "q": (None, "q", 0)}


def test_catchment_regions_cover_every_origin_once(spark, sf0001):
    regions = jobs.catchment_regions(spark, sf0001)
    codes = [r["code"] for r in regions.select("code").collect()]
    assert len(codes) == len(set(codes))
    hier = {r["origin"]: r["root"] for r in jobs.hub_hierarchy(spark, sf0001).collect()}
    got = {r["code"]: r["region"] for r in regions.collect()}
    assert all(got[o] == root for o, root in hier.items())
    assert default_cohort(spark, sf0001).where("origin is not null").select("origin").distinct().count() == len(hier)


def test_region_matrix_sums_to_known_origin_rows(spark, sf0001):
    matrix = jobs.region_flow_matrix(spark, sf0001)
    total = matrix.agg({"admissions": "sum"}).first()[0]
    assert total == default_cohort(spark, sf0001).where("origin is not null").count()
    regions = {r["region"] for r in jobs.catchment_regions(spark, sf0001).collect()}
    assert {r["home_region"] for r in matrix.collect()} <= regions
