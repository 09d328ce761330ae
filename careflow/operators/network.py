"""The patient-flow network: municipalities as nodes, migrant admissions as weighted edges.

The network is built by aggregating admissions to (origin, destination)
pairs, so its size is bounded by the number of municipality pairs with any
flow, whatever the number of admissions. The graph algorithms below are
iterative DataFrame jobs: each round is a join and an aggregation over the
edge list, and every few rounds the state is checkpointed to the shared
checkpoint folder, which keeps plans short and lets a lost executor resume
from the last checkpoint rather than from the first round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.columns import is_migrant
from careflow.session import reliable_checkpoint

# Teleport probability complement used by PageRank.
DAMPING = 0.85


def migrant_edges(flows: DataFrame) -> DataFrame:
    """(src, dst, w): migrant rows from ``src`` to ``dst``."""
    return (
        flows.where(is_migrant())
        .groupBy(F.col("origin").alias("src"), F.col("destination").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tol: float = 1e-10, checkpoint_every: int = 10, max_rounds: int = 1000
) -> DataFrame:
    """PageRank over weighted edges, dangling nodes spreading their rank uniformly.

    Solves y = (1 - d)/N + d * P^T y with P the row-normalised weights
    (dangling rows left at zero) and returns y / sum(y). With uniform
    teleport this equals PageRank with dangling mass spread evenly, and it
    avoids a global sum in every round. Each round contracts the L1 error by
    ``d``, so after ``c`` rounds the remaining error is at most
    d^c / (1 - d^c) times the change over those rounds; the rounds stop when
    that bound falls below ``tol``.
    """
    edges = reliable_checkpoint(edges)
    nodes = edges.select(F.col("src").alias("code")).union(edges.select(F.col("dst").alias("code"))).distinct()
    n = nodes.count()
    if n == 0:
        return edges.sparkSession.createDataFrame([], "code string, rank double, in_weight bigint, out_weight bigint")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = reliable_checkpoint(
        edges.join(out_w, "src").select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out_w")).alias("p"))
    )
    base = nodes.select("code", F.lit((1.0 - damping) / n).alias("y"))
    base = reliable_checkpoint(base)
    y = base
    prev = base
    rounds = 0
    while rounds < max_rounds:
        for _ in range(checkpoint_every):
            contrib = links.join(y, links["src"] == y["code"]).select(
                F.col("dst").alias("code"), (F.col("p") * F.col("y")).alias("y")
            )
            y = base.unionByName(contrib).groupBy("code").agg(F.sum("y").alias("y"))
            rounds += 1
        y = reliable_checkpoint(y)
        change = (
            y.join(prev.withColumnRenamed("y", "y0"), "code")
            .agg(F.sum(F.abs(F.col("y") - F.col("y0"))).alias("c"))
            .first()["c"]
        )
        prev = y
        factor = damping**checkpoint_every
        if change * factor / (1 - factor) < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not settle within {max_rounds} rounds")
    total = y.agg(F.sum("y")).first()[0]
    in_w = edges.groupBy(F.col("dst").alias("code")).agg(F.sum("w").alias("in_weight"))
    out = out_w.select(F.col("src").alias("code"), F.col("out_w").alias("out_weight"))
    return (
        y.select("code", (F.col("y") / F.lit(total)).alias("rank"))
        .join(in_w, "code", "left")
        .join(out, "code", "left")
        .select(
            "code",
            "rank",
            F.coalesce("in_weight", F.lit(0)).cast("long").alias("in_weight"),
            F.coalesce("out_weight", F.lit(0)).cast("long").alias("out_weight"),
        )
    )


def undirected_links(edges: DataFrame, min_weight: int) -> DataFrame:
    """(a, b) with a < b, linked when the flows both ways add up to ``min_weight`` or more."""
    pairs = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "w"
    )
    return pairs.groupBy("a", "b").agg(F.sum("w").alias("w")).where(F.col("w") >= min_weight).select("a", "b")


def connected_components(links: DataFrame, checkpoint_every: int = 3) -> DataFrame:
    """(code, component): the smallest code of each node's connected component.

    Minimum-label propagation: every round each node takes the smallest label
    among itself and its neighbours; rounds stop when no label changes.
    """
    both = reliable_checkpoint(
        links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    )
    labels = both.select(F.col("u").alias("code")).distinct().withColumn("label", F.col("code"))
    labels = reliable_checkpoint(labels)
    while True:
        current = labels
        for _ in range(checkpoint_every):
            offers = both.join(current, both["v"] == current["code"]).select(F.col("u").alias("code"), "label")
            current = current.unionByName(offers).groupBy("code").agg(F.min("label").alias("label"))
        current = reliable_checkpoint(current)
        changed = (
            current.join(labels.withColumnRenamed("label", "old"), "code").where(F.col("label") != F.col("old")).limit(1).count()
        )
        labels = current
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def flow_components(edges: DataFrame, min_weight: int = 20) -> DataFrame:
    """Components of the graph linking places with ``min_weight`` migrant rows between them."""
    links = reliable_checkpoint(undirected_links(edges, min_weight))
    comps = connected_components(links)
    degree = links.select(F.explode(F.array("a", "b")).alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("links"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").join(degree, "code").select("code", "component", "size", "links")


def origin_pairs(flows: DataFrame) -> DataFrame:
    """(origin, destination, c, m): rows and migrant rows per pair, non-NULL origins, checkpointed.

    Bounded by the number of place pairs; the network jobs that need both
    main destinations and region totals read it instead of the admissions.
    """
    return reliable_checkpoint(
        flows.where(F.col("origin").isNotNull())
        .groupBy("origin", "destination")
        .agg(F.count(F.lit(1)).alias("c"), F.count_if(is_migrant()).alias("m"))
    )


def top_destinations(flows: DataFrame | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """(origin, top): the non-NULL destination with most rows from each origin, ties to the smaller code."""
    if pairs is None:
        pairs = flows.where(F.col("origin").isNotNull()).groupBy("origin", "destination").agg(
            F.count(F.lit(1)).alias("c")
        )
    known = F.col("destination").isNotNull()
    return pairs.groupBy("origin").agg(
        F.min_by(F.when(known, F.col("destination")), F.when(known, F.struct((-F.col("c")).alias("n"), F.col("destination")))).alias("top")
    )


def hub_hierarchy(tops: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Ultimate referral hub of every origin, by following main destinations.

    ``f(c)`` is the main destination of ``c``, and a code without one (not
    an origin, or with no known destination) points to itself. Every path
    ends in a cycle; a self-loop is its own root, a longer cycle's root is
    its smallest code. Pointer doubling finds, for every code, a node on its
    cycle after ``2^k >= N`` steps, and the smallest code on that cycle, in
    O(log N) rounds of joins. Depths then come from a breadth-first walk
    backwards from the roots, one round per level.
    """
    tops = reliable_checkpoint(tops)
    f = tops.where(F.col("top").isNotNull()).select(F.col("origin").alias("code"), F.col("top").alias("nxt"))
    # Main destinations that are not origins themselves end a path.
    ends = f.select(F.col("nxt").alias("code")).subtract(tops.select(F.col("origin").alias("code")))
    f = f.unionByName(ends.select("code", F.col("code").alias("nxt")))
    no_top = tops.where(F.col("top").isNull()).select(F.col("origin").alias("code"), F.col("origin").alias("nxt"))
    f = reliable_checkpoint(f.unionByName(no_top))
    n = f.count()
    steps = max(1, math.ceil(math.log2(max(n, 2))) + 1)
    # jump = f^(2^i); low = smallest code on the first 2^i steps from a node.
    state = f.select("code", F.col("nxt").alias("jump"), F.least("code", "nxt").alias("low"))
    for i in range(steps):
        ahead = state.select(F.col("code").alias("c2"), F.col("jump").alias("j2"), F.col("low").alias("l2"))
        state = state.join(ahead, state["jump"] == ahead["c2"]).select(
            "code", F.col("j2").alias("jump"), F.least("low", "l2").alias("low")
        )
        if (i + 1) % checkpoint_every == 0:
            state = reliable_checkpoint(state)
    state = reliable_checkpoint(state)
    # After 2^steps >= N steps, "jump" lies on the node's cycle; the smallest
    # code of that cycle is "low" evaluated at the cycle node.
    on_cycle = state.select(F.col("code").alias("cyc"), F.col("low").alias("root"))
    roots = reliable_checkpoint(
        state.join(on_cycle, state["jump"] == on_cycle["cyc"]).select("code", "root")
    )
    reverse = reliable_checkpoint(
        f.join(roots, "code").where(F.col("code") != F.col("root")).select(
            F.col("nxt").alias("parent"), F.col("code").alias("child")
        )
    )
    frontier = roots.where(F.col("code") == F.col("root")).select("code", F.lit(0).alias("depth"))
    depths = frontier
    level = 0
    while True:
        level += 1
        nxt = reverse.join(frontier, reverse["parent"] == frontier["code"]).select(
            F.col("child").alias("code"), F.lit(level).alias("depth")
        )
        nxt = nxt.join(depths.select("code"), "code", "left_anti")
        nxt = reliable_checkpoint(nxt)
        if nxt.limit(1).count() == 0:
            break
        depths = reliable_checkpoint(depths.unionByName(nxt))
        frontier = nxt
    result = tops.where(F.col("origin").isNotNull()).join(roots, tops["origin"] == roots["code"], "left").join(
        depths.withColumnRenamed("code", "dcode"), F.col("origin") == F.col("dcode"), "left"
    )
    return reliable_checkpoint(
        result.select(
            "origin",
            F.col("top").alias("top_destination"),
            F.coalesce("root", "origin").alias("root"),
            F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
        )
    )


def catchment_regions(hierarchy: DataFrame, pairs: DataFrame) -> DataFrame:
    """Partition municipalities into regions: each region is one ultimate referral hub.

    ``pairs`` are the per-pair counts of ``origin_pairs``. Every home
    municipality joins the region of its root hub; a hub that is not itself
    an origin still heads its region. ``region_admissions`` is the
    demand of the region's residents and ``retained_share`` the share of it
    treated inside the region.
    """
    members = hierarchy.select(F.col("origin").alias("code"), F.col("root").alias("region"), "depth")
    heads = members.select(F.col("region").alias("code")).distinct().join(members.select("code"), "code", "left_anti")
    members = members.unionByName(heads.select("code", F.col("code").alias("region"), F.lit(0).alias("depth")))
    sizes = members.groupBy("region").agg(F.count(F.lit(1)).alias("region_size"))
    pairs = pairs.select("origin", "destination", F.col("c").alias("n"))
    home = members.select(F.col("code").alias("origin"), F.col("region").alias("home_region"))
    treated = members.select(F.col("code").alias("destination"), F.col("region").alias("care_region"))
    regional = pairs.join(home, "origin").join(treated, "destination", "left")
    retention = regional.groupBy(F.col("home_region").alias("region")).agg(
        F.sum("n").alias("region_admissions"),
        F.sum(F.when(F.col("care_region") == F.col("home_region"), F.col("n")).otherwise(0)).alias("retained"),
    )
    return (
        members.join(sizes, "region")
        .join(retention, "region", "left")
        .select(
            "code",
            "region",
            F.col("depth").cast("int").alias("depth"),
            "region_size",
            F.coalesce("region_admissions", F.lit(0)).cast("long").alias("region_admissions"),
            F.try_divide(F.col("retained").cast("double"), F.col("region_admissions")).alias("retained_share"),
        )
    )


def region_members(hierarchy: DataFrame) -> DataFrame:
    """(code, region): every origin with its root hub, and every root hub with itself."""
    members = hierarchy.select(F.col("origin").alias("code"), F.col("root").alias("region"))
    heads = members.select(F.col("region").alias("code")).distinct().join(members.select("code"), "code", "left_anti")
    return members.unionByName(heads.select("code", F.col("code").alias("region")))


def region_flow_matrix(hierarchy: DataFrame, pairs: DataFrame) -> DataFrame:
    """Admissions between catchment regions: home region of the patient, region of the facility.

    Reads per-pair counts (``origin_pairs``) and maps both ends to regions; a
    destination outside every region, or unknown, has a NULL care region.
    """
    pairs = pairs.select("origin", "destination", F.col("c").alias("n"), "m")
    members = region_members(hierarchy)
    home = members.select(F.col("code").alias("origin"), F.col("region").alias("home_region"))
    care = members.select(F.col("code").alias("destination"), F.col("region").alias("care_region"))
    return (
        pairs.join(home, "origin")
        .join(care, "destination", "left")
        .groupBy("home_region", "care_region")
        .agg(F.sum("n").cast("long").alias("admissions"), F.sum("m").cast("long").alias("migrant"))
    )
