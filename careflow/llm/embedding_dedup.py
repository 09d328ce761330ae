"""Near-duplicate vectors, found by walking a neighbour graph.

Vectors are dealt to overlapping shards around cluster centres. In each shard
every vector is linked to near and to some far ones, thinned so that links lead in
different directions. The lists that a vector has from several shards are
united into one flat graph. Every vector is then searched: a greedy walk from the
shard's medoid comes near it, and the search spreads from there over all
vectors in range. Similarities are computed exactly, and every fiftieth search is
compared with a full scan of its shard; if too much is missing, the shard is searched more widely.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.components import connected_components, unite
from careflow.llm.storage import broadcast_if_small, stored

MIN_COSINE = 0.98
# Vectors per cluster, and the bound of the sample from which centres are learned.
SHARD_ROWS = 8000
SAMPLE_ROWS = 20_000
# Vectors of the sample behind each centre at least. So clusters, not their number, grow once the sample is used up.
SAMPLE_PER_CENTRE = 5
# Vectors compared with all centres at once.
SLICE_ROWS = 1024
# Larger shards, such as thousands of copies with slight noise, are searched part against part.
PART_ROWS = 16_000
NEAR, FAR, DEGREE, ALPHA = 32, 16, 24, 1.2
BEAM = 24
AUDIT_EVERY = 50
MIN_RECALL = 0.98
_SHARD = ["label", "dims", "shard"]


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _centres(sample: pd.DataFrame, rate: float) -> dict[tuple[int, int], np.ndarray]:
    """Cluster centres for each label and vector length that needs more than one shard."""
    out = {}
    for key, rows in sample.groupby(["label", "dims"]):
        points = _unit(rows["embedding"])
        count = min(-(-round(len(rows) / rate) // SHARD_ROWS), -(-len(points) // SAMPLE_PER_CENTRE))
        if count > 1:
            centres = points[np.random.default_rng(0).choice(len(points), count, replace=False)]
            for _ in range(8):
                nearest = (points @ centres.T).argmax(axis=1)
                sums = np.stack([points[nearest == k].sum(axis=0) for k in range(count)])
                norms = np.linalg.norm(sums, axis=1, keepdims=True)
                centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
            out[key] = centres
    return out


def _dealt(unique: DataFrame, min_cosine: float) -> DataFrame:
    """Each vector in its nearest cluster (``home``) and in every other one that could be home to a vector in range.

    Vectors in range are at most ``reach`` apart, so only clusters whose border is within reach matter.
    """
    rows = unique.count()
    rate = min(1.0, SAMPLE_ROWS / max(rows, 1))
    chosen = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(rate * 1_000_000)
    centres = _centres(unique.where(chosen).select("label", "dims", "embedding").toPandas(), rate)
    reach = np.sqrt(2 - 2 * min_cosine)

    def deal(batches):
        for batch in batches:
            for key, rows in batch.groupby(["label", "dims"]):
                if key not in centres:
                    yield rows.assign(shard=0, home=True)
                    continue
                middle = centres[key]
                between = np.sqrt(np.maximum(2 - 2 * middle @ middle.T, 0))
                for start in range(0, len(rows), SLICE_ROWS):
                    own = rows.iloc[start : start + SLICE_ROWS]
                    near = _unit(own["embedding"]) @ middle.T
                    home = near.argmax(axis=1)
                    # Distance to the plane halfway between two centres.
                    inside = (near.max(axis=1)[:, None] - near) <= reach * between[home] + 1e-9
                    row, shard = np.nonzero(inside)
                    yield own.iloc[row].assign(shard=shard, home=home[row] == shard)

    schema = "node long, label long, dims int, embedding array<double>, copies long, shard int, home boolean"
    members = stored(unique.select("node", "label", "dims", "embedding", "copies").mapInPandas(deal, schema), "shard-members")
    parts = members.groupBy(*_SHARD).agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    members = members.join(broadcast_if_small(stored(parts, "shard-parts")), _SHARD)
    return members.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))


def _pruned(points: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each point: the nearest first, leaving out those that a chosen one is clearly nearer to."""
    count, rng, out = len(points), np.random.default_rng(0), []
    for start in range(0, count, 256):
        own = np.arange(start, min(start + 256, count))
        like = points[own] @ points.T
        like[np.arange(len(own)), own] = -2
        near = np.argpartition(-like, min(NEAR, count - 1), axis=1)[:, :NEAR]
        seen = np.concatenate([near, rng.integers(0, count, (len(own), FAR))], axis=1)
        order = np.argsort(-np.take_along_axis(like, seen, 1), axis=1, kind="stable")
        seen = np.take_along_axis(seen, order, 1)
        apart = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(like, seen, 1), 0))
        between = np.sqrt(np.maximum(2 - 2 * points[seen] @ points[seen].transpose(0, 2, 1), 0))
        alive, kept = seen != own[:, None], np.zeros(seen.shape, bool)
        lines = np.arange(len(own))
        for _ in range(DEGREE):
            first = alive.argmax(axis=1)
            some = alive[lines, first]
            kept[lines[some], first[some]] = True
            alive &= ~(some[:, None] & (ALPHA * between[lines, first] <= apart))
            alive[lines, first] = False
        out += [np.unique(s[k]) for s, k in zip(seen, kept, strict=True)]
    return out


def _built(rows: pd.DataFrame) -> pd.DataFrame:
    nodes = rows["node"].to_numpy()
    return pd.DataFrame({"node": nodes, "neighbours": [nodes[x] for x in _pruned(_unit(rows["embedding"]))]})


def _in_range(point: np.ndarray, points: np.ndarray, links: list[np.ndarray], starts: np.ndarray, beam: int, min_cosine: float) -> np.ndarray:
    """Points within range that the graph leads to from ``starts``."""
    like = np.full(len(points), -2.0)
    like[starts] = points[starts] @ point
    front, open_ = starts, np.zeros(len(points), bool)
    open_[starts] = True
    while len(front):
        open_[front] = False
        new = np.unique(np.concatenate([links[k] for k in front]))
        new = new[like[new] == -2]
        like[new] = points[new] @ point
        open_[new] = True
        # Everything in range is followed; outside, only the best few are.
        waiting = np.flatnonzero(open_)
        best = waiting[np.argsort(-like[waiting])[:beam]]
        seen = like[like > -2]
        bar = np.partition(seen, -beam)[-beam] if len(seen) > beam else -2
        front = waiting[like[waiting] >= min_cosine]
        front = front if len(front) else best[like[best] >= bar][:4]
    return np.flatnonzero(like >= min_cosine)


def _searched(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links of the queries among ``rows`` to the graph nodes among them, and the groups they form."""
    rows = rows.sort_values("node")
    points, ids, copies = _unit(rows["embedding"]), rows["node"].to_numpy(), rows["copies"].to_numpy()
    graph, queries = np.flatnonzero(rows["in_graph"]), np.flatnonzero(rows["is_query"])
    links, audited = np.zeros(len(rows), np.int64), np.full(len(rows), -1)
    root = np.arange(len(rows))
    if len(graph) and len(queries):
        sizes = rows["neighbours"].map(len).to_numpy()
        to = np.concatenate(rows["neighbours"].to_numpy())
        at = np.minimum(np.searchsorted(ids, to), len(ids) - 1)
        source = np.repeat(np.arange(len(rows)), sizes)
        held = (ids[at] == to) & rows["in_graph"].to_numpy()[at]
        ends = np.concatenate([np.stack([source[held], at[held]]), np.stack([at[held], source[held]])], axis=1)
        ends = ends[:, np.argsort(ends[0], kind="stable")]
        both_ways = np.split(ends[1], np.searchsorted(ends[0], np.arange(1, len(rows))))
        medoid = graph[(points[graph] @ points[graph].sum(axis=0)).argmax()]
        audits = queries[ids[queries] % AUDIT_EVERY == 0]
        full = {q: np.setdiff1d(graph[points[graph] @ points[q] >= min_cosine], [q]) for q in audits}
        beam = BEAM

        def search(q: int) -> np.ndarray:
            if beam >= len(rows):
                found = graph[points[graph] @ points[q] >= min_cosine]
            else:
                found = _in_range(points[q], points, both_ways, np.unique(np.append(both_ways[q], medoid)), beam, min_cosine)
            return found[(found != q) & in_graph[found]]

        in_graph = rows["in_graph"].to_numpy()
        while sum(len(search(q)) for q in audits) < MIN_RECALL * sum(map(len, full.values())):
            beam *= 4
        for q in queries:
            found = search(q)
            links[q] = copies[found].sum()
            unite(root, np.full(len(found), q), found)
        for q, found in full.items():
            audited[q] = copies[found].sum()
    return pd.DataFrame({"node": ids, "links": links, "audited": audited, "root": ids[root]})


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept, audited_links) for every row of ``vectors`` (vec_id, embedding, label).

    Two vectors are linked if they have the same label and length and a cosine
    of at least ``min_cosine``. Vectors that are null, empty or zero, hold a
    null or non-finite component, or have a null label are linked with nothing.
    Equal vectors are searched once and counted each. ``audited_links`` is the number of links by full scan,
    for the searches that were audited, else null; its sum against that of ``n_links`` gives the recall.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    unique = rows.where(usable & F.col("label").isNotNull()).groupBy("label", "embedding")
    unique = stored(unique.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).withColumn("dims", F.size("embedding")), "unique-vectors")

    members = _dealt(unique, min_cosine)
    lists = members.groupBy(*_SHARD, "part").applyInPandas(_built, "node long, neighbours array<long>")
    graph = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))

    every = F.sequence(F.lit(0), F.col("parts") - 1)
    as_node = F.transform(every, lambda i: F.struct(i.alias("queries"), F.col("part").alias("nodes")))
    as_query = F.when(F.col("home"), F.transform(every, lambda j: F.struct(F.col("part").alias("queries"), j.alias("nodes")))).otherwise(F.slice(as_node, 1, 0))
    tasks = members.join(graph, "node").withColumn("task", F.explode(F.array_union(as_node, as_query)))
    tasks = tasks.select(
        *_SHARD, "task.queries", "task.nodes", "node", "embedding", "copies", "neighbours",
        (F.col("task.nodes") == F.col("part")).alias("in_graph"), (F.col("home") & (F.col("task.queries") == F.col("part"))).alias("is_query"),
    )
    found = tasks.groupBy(*_SHARD, "queries", "nodes").applyInPandas(lambda r: _searched(r, min_cosine), "node long, links long, audited long, root long")
    found = stored(found, "vector-links")

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"), F.sum(F.when(F.col("audited") >= 0, F.col("audited"))).alias("audited"))
    result = unique.join(counts, "node").join(groups, "node", "left").select("label", "embedding", "node", "copies", "links", "audited", "component")
    others = F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0))
    component = F.coalesce("component", "node", "vec_id")
    return rows.join(result, ["label", "embedding"], "left").select(
        "vec_id", others.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"), (F.col("audited") + F.col("copies") - 1).alias("audited_links")
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
