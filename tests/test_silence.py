"""Alerts for facilities that stop reporting, on made-up rows in batches of several sizes."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from careflow.operators.quality import ADMISSION_COLUMNS
from careflow.sources.tables import ADMISSIONS_SCHEMA
from careflow.streaming.jobs import StreamFolders, run_silent_facilities

START = dt.datetime(2020, 1, 1, 12)
LIMIT = dt.timedelta(days=90)


def rows():
    rng = random.Random(3)
    out = [("often", START + dt.timedelta(days=3 * k)) for k in range(200)]
    out += [("seldom", START + dt.timedelta(days=d, microseconds=m)) for d, m in ((0, 0), (90, 0), (180, 1), (400, 0), (400, 0), (520, 5))]
    out += [("gone", START + dt.timedelta(days=d)) for d in (1, 1, 30)] + [("unlisted", START), (None, START + dt.timedelta(days=599)), ("late", START + dt.timedelta(days=560))]
    rng.shuffle(out)
    return sorted(out, key=lambda r: r[1])


def plain_silences(seen, listed):
    clock, out = max(t for _, t in seen), set()
    for name in listed:
        times = sorted({t for c, t in seen if c == name})
        for last, following in zip(times, [*times[1:], None], strict=False):
            if (following or clock) > last + LIMIT:
                out.add((name, last, last + LIMIT, following))
    return out


@pytest.mark.parametrize("cuts", [[210], [1, 2, 70, 71, 150, 205], list(range(20, 200, 20))])
def test_alerts_do_not_depend_on_batches(spark, scratch, cuts):
    seen = rows()
    facilities = spark.createDataFrame([("often", "1"), ("seldom", "1"), ("seldom", "2"), ("gone", None), ("late", "1"), ("never", "1")], "cnes string, munic_mov string")
    folders = StreamFolders(f"{scratch}/checkpoint", f"{scratch}/silences")
    at = 0
    for cut in [*cuts, len(seen)]:
        # Each landing is followed by a run, as after a stop. An alert is there once its time has passed.
        table = spark.createDataFrame(seen[at:cut], "cnes string, loaded_at timestamp")
        for field in ADMISSIONS_SCHEMA:
            if field.name not in table.columns:
                table = table.withColumn(field.name, F.lit(None).cast(field.dataType))
        table.select(*ADMISSION_COLUMNS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        at = cut
        got = run_silent_facilities(spark, f"{scratch}/landing", facilities, folders)
        found = [tuple(r) for r in got.collect()]
        assert len(found) == len(set(found))
        assert set(found) == plain_silences(seen[:cut], ["often", "seldom", "gone", "late", "never"])
    assert {(c, r is None) for c, _, _, r in found} == {("seldom", False), ("gone", True)}
