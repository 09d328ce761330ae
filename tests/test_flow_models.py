"""Expected flows, clusters and shifts of outflow, against plain searches."""

import math
from itertools import combinations

import numpy as np
import pytest

from careflow.operators import gravity, shifts
from careflow.operators.clusters import outflow_clusters
from careflow.operators.geo import box_centres
from careflow.plans import analyses, geo
from tests.test_siting import _km

FLOWS = "origin string, destination string"
BOXES = "code string, min_lon double, max_lon double, min_lat double, max_lat double"


def boxes(spark, places):
    return spark.createDataFrame([(code, lon - 0.1, lon + 0.1, lat - 0.1, lat + 0.1) for code, (lon, lat) in places.items()], BOXES)


@pytest.mark.parametrize("task_places", [2, 128])
def test_expected_flows_keep_all_sums(spark, monkeypatch, task_places):
    monkeypatch.setattr(gravity, "TASK_PLACES", task_places)
    monkeypatch.setattr(gravity, "BLOCK_ROWS", 3)
    rng = np.random.default_rng(1)
    places = {f"p{k}": tuple(rng.uniform(-20, 20, 2).tolist()) for k in range(9)}
    # Every pair occurs, so all expected flows are returned and can be added up.
    rows = [(o, d) for o in list(places)[:7] for d in list(places)[4:] if o != d for _ in range(rng.integers(1, 40))]
    rows += [("p0", "p0"), ("p0", None), (None, "p5"), ("elsewhere", "p5")]
    got = gravity.expected_flows(spark.createDataFrame(rows, FLOWS), boxes(spark, places)).toPandas()
    assert got["observed"].sum() == len(rows) - 4
    for key in ("origin", "destination"):
        sums = got.groupby(key)[["observed", "expected"]].sum()
        np.testing.assert_allclose(sums["expected"], sums["observed"], rtol=1e-7)
    assert math.isclose((got["km"] * got["expected"]).sum(), (got["km"] * got["observed"]).sum(), rel_tol=1e-7)
    # The logarithm is a sum of an origin's part, a destination's part and a multiple of the distance.
    parts = np.hstack([np.equal.outer(got[c].to_numpy(), sorted(set(got[c]))).astype(float) for c in ("origin", "destination")] + [got[["km"]]])
    _, left, *_ = np.linalg.lstsq(parts, np.log(got["expected"]))
    fitted = parts @ np.linalg.lstsq(parts, np.log(got["expected"]))[0]
    np.testing.assert_allclose(fitted, np.log(got["expected"]), atol=1e-7)
    np.testing.assert_allclose(got["ratio"], got["observed"] / got["expected"])


def test_expected_flows_of_few_places(spark):
    places = boxes(spark, {"a": (0.0, 0.0), "b": (3.0, 1.0)})
    assert gravity.expected_flows(spark.createDataFrame([], FLOWS), places).count() == 0
    rows = gravity.expected_flows(spark.createDataFrame([("a", "b")] * 3 + [("b", "a")], FLOWS), places).collect()
    assert {(r["origin"], r["observed"]): round(r["expected"], 6) for r in rows} == {("a", 3): 3.0, ("b", 1): 1.0}


def plain_clusters(counts, centres, max_km, min_gain):
    places = sorted(c for c in counts if c in centres)
    total, moved = (sum(counts[p][k] for p in places) for k in (0, 1))

    def likelihood(n, m):
        return sum(x * math.log(x / n) for x in (m, n - m) if x)

    zones = []
    for c in places:
        near = sorted((0.0 if c == p else _km(centres[c], centres[p]), p) for p in places)
        members, n, m = [], 0, 0
        for k, (km, p) in enumerate(near):
            if km > max_km:
                break
            members.append(p)
            n, m = n + counts[p][0], m + counts[p][1]
            if (k + 1 == len(near) or near[k + 1][0] > km) and m * (total - n) > (moved - m) * n:
                gain = likelihood(n, m) + likelihood(total - n, moved - m) - likelihood(total, moved)
                if gain >= min_gain:
                    zones.append((-gain, c, km, frozenset(members), n, m))
    found, taken = [], set()
    for loss, c, km, members, n, m in sorted(zones, key=lambda z: (round(z[0], 9), z[1])):
        if not members & taken:
            taken |= members
            found.append((c, km, sorted(members), n, m, -loss))
    return found


@pytest.mark.parametrize("min_gain", [10.0, 2.0])
def test_clusters_match_choosing_one_by_one(spark, sf0001, min_gain):
    flows, summary = analyses.cohort_flows(spark, sf0001), geo.load_boundaries(spark, sf0001)
    centres = {r["code"]: (r["lon"], r["lat"]) for r in box_centres(summary).collect()}
    counts = {}
    for r in flows.where("origin is not null and destination is not null").collect():
        n, m = counts.get(r["origin"], (0, 0))
        counts[r["origin"]] = (n + 1, m + (r["origin"] != r["destination"]))
    got = outflow_clusters(flows, summary, min_gain=min_gain).orderBy("cluster_rank").collect()
    expected = plain_clusters(counts, centres, 100.0, min_gain)
    assert [r["cluster_rank"] for r in got] == list(range(1, len(expected) + 1)) != []
    for r, (centre, km, origins, n, m, gain) in zip(got, expected, strict=True):
        assert (r["centre"], r["origins"], r["admissions"], r["migrant"]) == (centre, origins, n, m)
        assert math.isclose(r["radius_km"], km, abs_tol=1e-6) and math.isclose(r["gain"], gain, rel_tol=1e-9)


def test_no_clusters_without_outflow(spark):
    places = boxes(spark, {"a": (0.0, 0.0), "b": (0.3, 0.1)})
    for rows in ([], [("a", "a")] * 50 + [("b", "b")] * 50, [("a", "b")] * 90):
        assert outflow_clusters(spark.createDataFrame(rows, FLOWS), places).count() == 0


def plain_cuts(rows, migrant, shortest):
    months = len(rows)

    def cost(cuts):
        total = 2 * math.log(months) * len(cuts)
        for a, b in zip([0, *cuts], [*cuts, months], strict=True):
            n, m = sum(rows[a:b]), sum(migrant[a:b])
            total -= 2 * sum(x * math.log(x / n) for x in (m, n - m) if x)
        return total

    ways = [
        cuts for k in range(max(1, months // shortest)) for cuts in combinations(range(shortest, months - shortest + 1), k)
        if all(b - a >= shortest for a, b in zip(cuts, cuts[1:], strict=False))
    ]
    best = min(map(cost, ways))
    return list(min((c for c in ways if cost(c) <= best + 1e-6), key=lambda c: (len(c), c)))


def test_cuts_match_trying_all():
    rng = np.random.default_rng(7)
    found = 0
    for _ in range(60):
        months = int(rng.integers(1, 17))
        rows = rng.integers(1, 40, months)
        rate = np.repeat(rng.choice([0, 0.2, 0.5, 1], 4), 5)[:months]
        migrant = rng.binomial(rows, rate)
        cuts = shifts.best_cuts(rows, migrant, 3)
        assert cuts == plain_cuts(rows.tolist(), migrant.tolist(), 3)
        found += len(cuts)
    assert found > 20
    assert shifts.best_cuts(np.array([4, 4, 4, 4]), np.array([0, 0, 4, 4]), 2) == [2]


def test_shifts_of_origins(spark):
    def month(k):
        return 2020 + k // 12, k % 12 + 1

    rows = [("opened", "x" if k < 10 else "opened", *month(k)) for k in range(24) for _ in range(5)]
    rows += [("steady", "x", *month(k)) for k in range(24) for _ in range(5)] + [("few", "x" if k < 10 else "few", *month(k)) for k in range(24) for _ in range(2)]
    rows += [("opened", None, 2020, 1), (None, "x", 2020, 1), ("opened", "x", None, None)]
    got = shifts.outflow_shifts(spark.createDataFrame(rows, "origin string, destination string, year long, month long")).collect()
    assert [tuple(r) for r in got] == [("opened", 2020, 11, 100.0, 0.0)]
