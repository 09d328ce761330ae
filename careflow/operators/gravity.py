"""Patient flows that the size of places and the distance between them lead one to expect.

The model is a doubly constrained gravity model: an expected flow is the
product of a factor for the origin, one for the destination and a decay with
distance, such that all places send and receive what they really do and the total distance is right.
For a given decay and given destinations, each origin simply shares out its patients. What is left to find
minimises a convex function, by Newton's method. Every step is a Spark job
in which each task works on some of the destinations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.operators.geo import EARTH_RADIUS_KM, box_centres, haversine_km
from careflow.session import reliable_checkpoint

# Largest relative error of any sum, far below what matters, and the steps after which the search gives up.
TOLERANCE = 1e-9
MAX_STEPS = 100
# Origins handled at once in a task, and destinations of one task.
BLOCK_ROWS = 256
TASK_PLACES = 128


def _km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all of ``a`` and all of ``b``, given as (longitude, latitude) in radians."""
    h = np.sin((b[None, :, 1] - a[:, None, 1]) / 2) ** 2
    h += np.cos(a[:, None, 1]) * np.cos(b[None, :, 1]) * np.sin((b[None, :, 0] - a[:, None, 0]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(h))


class _Model:
    """Totals and centres of the places, and one step of the search. The number of places bounds all of it."""

    def __init__(self, origins: pd.DataFrame, destinations: pd.DataFrame, total_km: float):
        self.sent, self.received = origins["rows"].to_numpy(float), destinations["rows"].to_numpy(float)
        self.start, self.end = (np.radians(t[["lon", "lat"]].to_numpy(float)) for t in (origins, destinations))
        same = pd.Index(destinations["place"]).get_indexer(origins["place"])
        self.same, self.total_km = same, total_km

    def shares(self, lines: slice, pull: np.ndarray, decay: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How the origins in ``lines`` share out their patients, the distances, and the logarithm of what each divides by."""
        km = _km(self.start[lines], self.end)
        power = pull - decay * km
        own = np.flatnonzero(self.same[lines] >= 0)
        power[own, self.same[lines][own]] = -np.inf
        top = power.max(axis=1, keepdims=True)
        share = np.exp(power - top)
        total = share.sum(axis=1, keepdims=True)
        return share / total, km, (top + np.log(total)).ravel()

    def derivatives(self, places: slice, pull: np.ndarray, decay: float) -> pd.DataFrame:
        """One row for each of these destinations: patients expected, and how they change with every factor and the decay.

        The first task adds a row for the decay, with place -1, and with the divisors of all origins.
        """
        count = len(pull)
        places = range(*places.indices(count))
        expected, slopes = np.zeros(len(places)), np.zeros((len(places), count + 1))
        km_sum, km_slope, divisors = 0.0, 0.0, []
        for at in range(0, len(self.sent), BLOCK_ROWS):
            lines = slice(at, at + BLOCK_ROWS)
            share, km, divisor = self.shares(lines, pull, decay)
            flow = self.sent[lines, None] * share[:, places.start : places.stop]
            mean = (share * km).sum(axis=1)
            expected += flow.sum(axis=0)
            slopes[:, :count] -= flow.T @ share
            slopes[:, count] -= (flow * (km[:, places.start : places.stop] - mean[:, None])).sum(axis=0)
            km_sum += self.sent[lines] @ mean
            km_slope += self.sent[lines] @ ((share * km**2).sum(axis=1) - mean**2)
            divisors.append(divisor)
        slopes[np.arange(len(places)), places] += expected
        rows = pd.DataFrame({"place": places, "expected": expected, "slopes": list(slopes)})
        if places.start == 0:
            rows.loc[len(rows)] = [-1, km_sum, np.append(km_slope, np.concatenate(divisors))]
        return rows


def _solved(spark: SparkSession, model: _Model) -> tuple[np.ndarray, np.ndarray, float]:
    """Logarithms of the origins' and destinations' factors, and the decay per kilometre."""
    count = len(model.received)
    tasks = -(-count // TASK_PLACES)

    def evaluated(pull: np.ndarray, decay: float) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for k in batch["id"]:
                    yield model.derivatives(slice(k * TASK_PLACES, (k + 1) * TASK_PLACES), pull, decay)

        found = spark.range(tasks, numPartitions=tasks).mapInPandas(work, "place int, expected double, slopes array<double>").toPandas().sort_values("place")
        last, rest = found.iloc[0], found.iloc[1:]
        slopes = np.zeros((count + 1, count + 1))
        slopes[:count] = np.stack(rest["slopes"].to_numpy())
        slopes[count, :count], slopes[count, count] = slopes[:count, count], last["slopes"][0]
        divisors = np.asarray(last["slopes"][1:])
        error = np.append(rest["expected"].to_numpy() - model.received, model.total_km - last["expected"])
        return model.sent @ divisors - model.received @ pull + decay * model.total_km, error, slopes, divisors

    pull, decay = np.log(model.received), model.sent.sum() / max(model.total_km, 1e-9)
    value, error, slopes, divisors = evaluated(pull, decay)
    sums = np.append(model.received, max(model.total_km, 1e-9))
    for _ in range(MAX_STEPS):
        if np.abs(error / sums).max() <= TOLERANCE:
            return np.log(model.sent) - divisors, pull, decay
        # One factor is free, since only products matter; this holds their sum in place.
        scale = np.sqrt(np.maximum(np.diag(slopes), 1e-300))
        held = slopes / np.outer(scale, scale)
        level = np.append(scale[:count], 0) / np.linalg.norm(scale[:count])
        held += np.outer(level, level) + 1e-13 * np.eye(count + 1)
        step = np.linalg.solve(held, error / scale) / scale
        while True:
            new = evaluated(pull - step[:count], decay - step[count])
            if new[0] <= value + 1e-11 * abs(value) or np.abs(step).max() < 1e-12:
                break
            step = step / 4
        pull, decay = pull - step[:count], decay - step[count]
        value, error, slopes, divisors = new
    raise ValueError("no gravity model fits these flows")


def expected_flows(flows: DataFrame, boundary_summary: DataFrame) -> DataFrame:
    """Observed and expected migrant rows per (origin, destination), with the distance and their ratio.

    Counts the migrant rows between places with exactly one boundary. Any of their origins may send patients to any of
    their destinations but itself. A ratio above 1 means more patients than size and distance explain.
    """
    counts = flows.where(F.col("origin") != F.col("destination")).groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("observed"))
    centres = box_centres(boundary_summary).where("lon is not null and lat is not null")
    start, end = (centres.select(F.col("code").alias(name), F.col("lon").alias(f"{name[0]}_lon"), F.col("lat").alias(f"{name[0]}_lat")) for name in ("origin", "destination"))
    pairs = counts.join(start, "origin").join(end, "destination").withColumn("km", haversine_km("o_lon", "o_lat", "d_lon", "d_lat"))
    pairs = reliable_checkpoint(pairs)

    def places(name: str) -> pd.DataFrame:
        """Each place once, with its rows; there are as many as municipalities."""
        lon, lat = (F.first(f"{name[0]}_{c}").alias(c) for c in ("lon", "lat"))
        return pairs.groupBy(F.col(name).alias("place")).agg(F.sum("observed").alias("rows"), lon, lat).sort("place").toPandas()

    origins, destinations = places("origin"), places("destination")
    if not len(origins):
        return pairs.select("origin", "destination", "km", "observed", F.lit(None).cast("double").alias("expected"), F.lit(None).cast("double").alias("ratio"))
    spark = flows.sparkSession
    push, pull, decay = _solved(spark, _Model(origins, destinations, pairs.agg(F.sum(F.col("km") * F.col("observed"))).first()[0]))
    sending = spark.createDataFrame(origins[["place"]].assign(push=push), "origin string, push double")
    receiving = spark.createDataFrame(destinations[["place"]].assign(pull=pull), "destination string, pull double")
    expected = F.exp(F.col("push") + F.col("pull") - F.lit(float(decay)) * F.col("km"))
    return (
        pairs.join(F.broadcast(sending), "origin").join(F.broadcast(receiving), "destination").withColumn("expected", expected)
        .select("origin", "destination", "km", "observed", "expected", (F.col("observed") / F.col("expected")).alias("ratio"))
    )
