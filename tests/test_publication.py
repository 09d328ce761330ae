"""The monthly publication against reference SQL over the months delivered so far."""

import os

import duckdb

from careflow.plans.publication import count_changes, monthly_publication
from careflow.plans.reports_sql import MONTHLY_PUBLICATION
from tests.compare import assert_same_rows, duckdb_result


def _deliver(source, months, folder, times=1):
    """The tables as they are once ``months`` have arrived, each ``times`` times."""
    os.makedirs(folder)
    for name in ("internacoes", "hospital", "especialidade"):
        rows = f"SELECT * FROM read_parquet('{source}/{name}.parquet')"
        if name == "internacoes":
            rows = " UNION ALL ".join([f"{rows} WHERE competencia IN {tuple(months)}"] * times)
        duckdb.sql(f"COPY ({rows}) TO '{folder}/{name}.parquet' (FORMAT parquet)")
    return folder



def test_each_month_is_published_once_and_replaces_the_last(spark, odd, scratch):
    months = [r[0] for r in duckdb.sql(
        f"SELECT competencia FROM read_parquet('{odd}/internacoes.parquet') GROUP BY 1 ORDER BY 1 DESC LIMIT 5").fetchall()][::-1]
    out = os.path.join(scratch, "out")
    for n in (2, 5):  # the second run goes on after the first
        tables = _deliver(odd, months[:n], os.path.join(scratch, f"first-{n}"))
        assert_same_rows(monthly_publication(spark, tables, out), duckdb_result(tables, MONTHLY_PUBLICATION))
        assert spark.read.parquet(out).select("as_of").distinct().count() == n
    published = monthly_publication(spark, _deliver(odd, months, os.path.join(scratch, "again"), times=2), out).toPandas()
    assert_same_rows(monthly_publication(spark, os.path.join(scratch, "again")), published)


def test_without_admissions_there_is_no_publication(spark, odd, scratch):
    assert monthly_publication(spark, _deliver(odd, ["none", "at all"], os.path.join(scratch, "empty"))).count() == 0


def test_a_month_keeps_counts_of_places_not_of_pairs(spark):
    pairs = [("202401", 2024, 1, f"o{a}", f"d{b}", "x", True, 1) for a in range(20) for b in range(20)]
    changes = spark.createDataFrame(
        pairs, "as_of string, year long, month long, origin string, destination string, specialty string, in_age_range boolean, change long")
    # One total, one month, and 20 each of origins, origins with a specialty, and destinations.
    assert count_changes(changes).count() == 1 + 1 + 3 * 20
