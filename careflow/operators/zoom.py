"""Lighter boundaries for each zoom level of a map, with borders that still meet.

Neighbouring municipalities store their common border twice. Both copies must lose the same pairs, or the map shows
gaps. So rings are cut where a shared border begins or ends, and every piece is thinned on its own, in an order that
depends on its pairs alone: each ring that holds the piece gets the same result, wherever it is computed.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.session import reliable_checkpoint

# Zoom level and the distance, in degrees, by which a border may move there; finest first.
TOLERANCES = {8: 0.0025, 6: 0.01, 4: 0.04}

# levels_kept: for each pair the number of levels, finest first, that keep it; -1 for a pair that only closes its ring.
# short: rings of which only two border ends are left from some level on, and the pairs that could return.
_THINNED = """levels_kept array<array<array<int>>>,
    short array<struct<level: int, ends: array<array<double>>, spare: array<array<double>>>>"""


def _loop(ring: Column) -> Column:
    """A ring without the pair that closes it."""
    closed = (F.size(ring) > 1) & (F.element_at(ring, 1) == F.element_at(ring, -1))
    return F.when(closed, F.slice(ring, 1, F.size(ring) - 1)).otherwise(ring)


def _ring_pairs(boundaries: DataFrame) -> DataFrame:
    """Every pair of every ring with the two pairs beside it."""
    rings = boundaries.select("codarea", F.explode(F.flatten("geometry")).alias("ring"))
    loops = rings.select("codarea", _loop(F.col("ring")).alias("loop")).where(F.size("loop") > 0)
    loop, size = F.col("loop"), F.size("loop")
    before = F.concat(F.slice(loop, -1, 1), F.slice(loop, F.lit(1), size - 1))
    after = F.concat(F.slice(loop, F.lit(2), size - 1), F.slice(loop, 1, 1))
    beside = loops.select(
        "codarea",
        F.monotonically_increasing_id().alias("ring_id"),
        F.explode(F.arrays_zip(loop.alias("pair"), before.alias("before"), after.alias("after"))).alias("p"),
    )
    return beside.select(
        "codarea", "ring_id", "p.pair", F.array_sort(F.array("p.before", "p.after")).alias("beside")
    )


def border_ends(pairs: DataFrame) -> DataFrame:
    """Pairs that no level may drop, as one list per boundary that holds them.

    A shared border begins or ends where the rings at a pair go on to different pairs. Pairs that one ring
    visits twice, and tips where it turns back, count as ends too.
    """
    met = pairs.groupBy("pair").agg(
        F.min("beside").alias("least"),
        F.max("beside").alias("most"),
        F.count("*").alias("visits"),
        F.size(F.collect_set("ring_id")).alias("rings"),
        F.collect_set("codarea").alias("codes"),
    )
    turns_back = F.col("least")[0] == F.col("least")[1]
    ends = met.where((F.col("least") != F.col("most")) | (F.col("visits") > F.col("rings")) | turns_back)
    return ends.select(F.explode("codes").alias("codarea"), "pair").groupBy("codarea").agg(F.collect_list("pair").alias("ends"))


def _farthest(points: list, start: int, stop: int) -> tuple[float, int]:
    """Largest distance of the pairs between two places of a loop from the segment joining these, and their count."""
    (x, y), (to_x, to_y) = points[start], points[stop]
    dx, dy = to_x - x, to_y - y
    square = dx * dx + dy * dy
    count = (stop - start) % len(points) - 1
    farthest = 0.0
    for k in range(start + 1, start + 1 + count):
        px, py = points[k % len(points)]
        along = min(1.0, max(0.0, ((px - x) * dx + (py - y) * dy) / square)) if square else 0.0
        farthest = max(farthest, math.hypot(px - x - along * dx, py - y - along * dy))
    return farthest, count


def thin(points: list, fixed: set[int], least: int, tolerances: list[float]) -> tuple[list[int], int | None]:
    """Drop the pairs of a loop one by one, the one that moves the border least first.

    Returns for each pair the number of tolerances (ascending) that keep it, and the place of the pair dropped
    last. At each tolerance no further pair can go. ``fixed`` places stay, and so do ``least`` pairs in all.
    """
    size = len(points)
    before, after = [(k - 1) % size for k in range(size)], [(k + 1) % size for k in range(size)]
    kept, last = [len(tolerances)] * size, None
    cost = {k: (*_farthest(points, before[k], after[k]), k) for k in range(size) if k not in fixed}
    queue = list(cost.values())
    heapq.heapify(queue)
    left = size
    for level, tolerance in enumerate(tolerances):
        while queue and left > least and queue[0][0] <= tolerance:
            entry = heapq.heappop(queue)
            place = entry[2]
            if cost.get(place) != entry:
                continue  # its neighbours have changed since
            del cost[place]
            kept[place], last, left = level, place, left - 1
            a, b = before[place], after[place]
            after[a], before[b] = b, a
            for k in (a, b):
                if k in cost:
                    cost[k] = (*_farthest(points, before[k], after[k]), k)
                    heapq.heappush(queue, cost[k])
    return kept, last


def _thin_ring(ring: list, ends: set, tolerances: list[float]) -> tuple[list[int], list[dict]]:
    """Levels that keep each pair of a ring (-1 for the closing pair), and the levels at which it is short."""
    points = [tuple(p) for p in ring]
    closing = [-1] if len(points) > 1 and points[0] == points[-1] else []
    points = points[: len(points) - len(closing)]
    size = len(points)
    fixed = [k for k in range(size) if points[k] in ends]
    kept = [len(tolerances)] * size
    if not fixed:  # the same start and direction for every ring that runs along this loop
        start = min(range(size), key=points.__getitem__, default=0)
        step = 1 if size and points[(start + 1) % size] <= points[start - 1] else -1
        places = [(start + step * k) % size for k in range(size)]
        for place, levels in zip(places, thin([points[k] for k in places], set(), 3, tolerances)[0]):
            kept[place] = levels
        return kept + closing, []
    spare, open_levels, loops = [], 0, False
    for start, stop in zip(fixed, fixed[1:] + [fixed[0] + size]):
        places = [k % size for k in range(start, stop + 1)]
        if [points[k] for k in reversed(places)] < [points[k] for k in places]:
            places.reverse()
        loop = points[places[0]] == points[places[-1]]
        loops |= loop
        places = places[:-1] if loop else places
        ends_at = {0} if loop else {0, len(places) - 1}
        levels, last = thin([points[k] for k in places], ends_at, 3 if loop else 2, tolerances)
        for place, level in zip(places, levels):
            kept[place] = level
        if last is not None:
            spare.append(list(points[places[last]]))
        open_levels = max([open_levels, *(v for k, v in enumerate(levels) if k not in ends_at)])
    corners = sorted({points[k] for k in fixed})
    if loops or len(corners) > 2 or not spare:
        return kept + closing, []
    short = [{"level": v, "ends": [list(p) for p in corners], "spare": spare} for v in range(open_levels, len(tolerances))]
    return kept + closing, short


def _thinner(tolerances: list[float]):
    @F.udf(_THINNED)
    def thinned(geometry, ends):
        stay = {tuple(p) for p in ends or []}
        done = [[_thin_ring(ring, stay, tolerances) for ring in rings] for rings in geometry or []]
        return [[kept for kept, _ in rings] for rings in done], [s for rings in done for _, short in rings for s in short]

    return thinned


def _returning(short: DataFrame) -> DataFrame:
    """Pairs to put back so that each short ring has three again, as few as that needs.

    Short rings between the same two ends may share a piece of border, so they are settled together.
    """
    rings = F.col("rings")
    chosen = F.aggregate(
        rings,
        F.array().cast("array<array<double>>"),
        lambda done, spare: F.when(F.arrays_overlap(done, spare), done).otherwise(F.concat(done, F.slice(spare, 1, 1))),
    )
    needed = F.aggregate(
        "chosen",
        F.col("chosen"),
        lambda left, pair: F.when(
            F.forall(rings, lambda spare: F.arrays_overlap(F.filter(left, lambda p: p != pair), spare)),
            F.filter(left, lambda p: p != pair),
        ).otherwise(left),
    )
    groups = short.groupBy("level", "ends").agg(F.sort_array(F.collect_set("spare")).alias("rings"))
    return groups.withColumn("chosen", chosen).select("level", F.explode(needed).alias("pair"))


def zoom_layers(boundaries: DataFrame, tolerances: dict[int, float] = TOLERANCES) -> DataFrame:
    """One row per boundary and zoom level, with fewer pairs the farther out the level is.

    ``boundaries`` has ``codarea`` and ``geometry`` (polygons, rings, pairs). Every dropped pair lies within the
    level's tolerance of the border drawn there. No ring vanishes: each keeps three different pairs if it has them.
    A boundary without geometry stays without.
    """
    zooms = sorted(tolerances, key=tolerances.get)
    pairs = _ring_pairs(boundaries)
    thinner = _thinner([tolerances[z] for z in zooms])
    tasks = boundaries.sparkSession.sparkContext.defaultParallelism  # few bytes, but much work each
    thinned = (
        boundaries.select("codarea", "geometry")
        .repartition(tasks, "codarea")
        .join(border_ends(pairs), "codarea", "left")
        .select("codarea", "geometry", thinner("geometry", "ends").alias("t"))
        .select("codarea", "geometry", "t.levels_kept", "t.short")
    )
    thinned = reliable_checkpoint(thinned)
    back = _returning(thinned.select(F.explode("short").alias("s")).select("s.*"))
    back = (
        pairs.join(back, "pair")
        .groupBy("codarea")
        .agg(F.collect_set(F.struct("level", "pair")).alias("back"))
    )
    levels = F.array(*[F.struct(F.lit(z).alias("zoom"), F.lit(k).alias("level")) for k, z in enumerate(zooms)])
    layers = thinned.join(back, "codarea", "left").withColumn("at", F.explode(levels))

    def drawn(ring: Column, polygon: Column, number: Column) -> Column:
        def stays(pair: Column, place: Column) -> Column:
            kept = F.col("levels_kept")[polygon][number][place]
            returns = F.coalesce(F.array_contains("back", F.struct("at.level", pair.alias("pair"))), F.lit(False))
            return (kept > F.col("at.level")) | ((kept >= 0) & returns)

        return F.filter(ring, stays)

    def closed(ring: Column) -> Column:
        return F.concat(ring, F.slice(ring, 1, 1))

    open_rings = F.transform("geometry", lambda rings, i: F.transform(rings, lambda ring, j: drawn(ring, i, j)))
    return layers.withColumn("rings", open_rings).select(
        "codarea",
        F.col("at.zoom").alias("zoom"),
        F.transform("rings", lambda rings: F.transform(rings, closed)).alias("geometry"),
    )
