"""Thinned boundaries keep borders together, stay within the tolerance and can't be thinned further."""

import math
from collections import defaultdict

import numpy as np
import pytest

from careflow.operators.zoom import TOLERANCES, zoom_layers
from careflow.plans import geo

GEOMETRY = "codarea string, geometry array<array<array<array<double>>>>"


def loop(ring):
    ring = [tuple(p) for p in ring]
    return ring[:-1] if len(ring) > 1 and ring[0] == ring[-1] else ring


def off(p, a, b):
    """Distance of a pair from the segment a-b."""
    (x, y), (dx, dy) = (p[0] - a[0], p[1] - a[1]), (b[0] - a[0], b[1] - a[1])
    along = min(max((x * dx + y * dy) / max(dx * dx + dy * dy, 1e-300), 0), 1)
    return math.hypot(x - along * dx, y - along * dy)


def ring_holds(ring, kept, tolerance, dropped=None):
    """Whether a ring drawn through its kept pairs follows the rules."""
    places = [k for k, p in enumerate(ring) if p in kept and p != dropped]
    if len({ring[k] for k in places}) < min(3, len(set(ring))):
        return False
    for a, b in zip(places, places[1:] + [places[0] + len(ring)]):
        if any(off(ring[k % len(ring)], ring[a], ring[b % len(ring)]) > tolerance + 1e-9 for k in range(a + 1, b)):
            return False
    return True


def check(stored, layers, tolerances, tried=lambda ring: True):
    """Compare layers with the rules, trying to drop every kept pair once more."""
    rings = {(code, i, j): loop(r) for code, polygons in stored for i, rs in enumerate(polygons) for j, r in enumerate(rs)}
    beside, holders = defaultdict(set), defaultdict(set)
    for key, ring in rings.items():
        for k, p in enumerate(ring):
            beside[p].add(frozenset((ring[k - 1], ring[(k + 1) % len(ring)])))
            holders[p].add(key)
    ends = {p for p, found in beside.items() if len(found) > 1}
    assert sorted((r["codarea"], r["zoom"]) for r in layers) == sorted((code, z) for code, _ in stored for z in tolerances)
    for zoom, tolerance in tolerances.items():
        drawn = {}
        for row in layers:
            if row["zoom"] == zoom:
                for i, polygon in enumerate(row["geometry"]):
                    for j, ring in enumerate(polygon):
                        assert ring[0] == ring[-1]
                        drawn[row["codarea"], i, j] = loop(ring)
        assert drawn.keys() == rings.keys()
        kept = {p for ring in drawn.values() for p in ring}
        assert ends <= kept
        for key, ring in rings.items():
            assert drawn[key] == [p for p in ring if p in kept]
            assert ring_holds(ring, kept, tolerance)
            for p in set(drawn[key]) - ends if tried(ring) else ():
                assert not all(ring_holds(rings[held], kept, tolerance - 2e-9, p) for held in holders[p]), (zoom, key, p)


def wavy(a, b, seed, steps=12, height=0.02):
    """An uneven border from a to b."""
    rng = np.random.default_rng(seed)
    along = np.linspace(a, b, steps)
    along[1:-1] += rng.uniform(-height, height, (steps - 2, 2))
    return [tuple(p) for p in along.round(6).tolist()]


def joined(*pieces):
    return [list(p) for piece in pieces for p in piece[:-1]] + [list(pieces[0][0])]


@pytest.mark.parametrize("height", [0.0, 0.004, 0.02, 0.1])
def test_shared_borders_stay_together(spark, height):
    """A grid of places, an enclave, and slivers side by side between the same two ends."""
    def border(a, b):
        low, high = sorted((a, b))
        piece = wavy(low, high, hash(low + high) % 1000, height=height)
        return piece if (a, b) == (low, high) else piece[::-1]

    stored = []
    for x in range(3):
        for y in range(3):
            corners = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1)]
            stored.append([f"g{x}{y}", [[joined(*[border(a, b) for a, b in zip(corners, corners[1:] + corners[:1])])]]])
    enclave = joined(*[border(a, b) for a, b in [((0.4, 0.4), (0.6, 0.4)), ((0.6, 0.4), (0.5, 0.6)), ((0.5, 0.6), (0.4, 0.4))]])
    stored[0][1][0].append(enclave[4:-1][::-1] + enclave[:5][::-1])
    stored.append(["enclave", [[enclave]]])
    lines = [wavy((10.0, 0.0), (10.5, 0.0), k, 6, 0.002) for k in range(4)]
    stored += [[f"sliver{k}", [[joined(lines[k], lines[k + 1][::-1])]]] for k in range(3)]
    stored += [["two pairs", [[[[20.0, 1.0], [20.0, 2.0], [20.0, 1.0]]]]], ["open", [[[[21.0, 1.0], [22.0, 2.0], [21.0, 2.0], [21.0, 1.5]]]]]]
    layers = zoom_layers(spark.createDataFrame([tuple(s) for s in stored], GEOMETRY)).collect()
    check(stored, layers, TOLERANCES)


def test_missing_shapes(spark):
    rows = [("none", None), ("empty", []), ("no rings", [[]])]
    found = zoom_layers(spark.createDataFrame(rows, GEOMETRY), {5: 0.1}).collect()
    assert sorted((r["codarea"], r["zoom"], r["geometry"]) for r in found) == sorted((c, 5, g) for c, g in rows)


def test_all_boundaries(spark, sf0001, scratch):
    stored = [(r["codarea"], r["geometry"]) for r in spark.read.parquet(f"{sf0001}/malha_municipal.parquet").selectExpr(
        "codarea", "from_json(if(geom_type = 'Polygon', concat('[', coordinates, ']'), coordinates), 'array<array<array<array<double>>>>') geometry"
    ).collect()]
    layers = geo.map_zoom_layers(spark, sf0001, f"{scratch}/layers").collect()
    # Trying each pair of long rings once more would take minutes.
    check(stored, layers, TOLERANCES, tried=lambda ring: len(ring) < 40)
    written = spark.read.text(f"{scratch}/layers")
    assert {(r["zoom"], r["count"]) for r in written.groupBy("zoom").count().collect()} == {(z, len(stored)) for z in TOLERANCES}
