"""A small hand-built admissions set that sits on every threshold and NULL case."""

from __future__ import annotations

import datetime as dt

from careflow.sources.tables import admissions_from

D = dt.date

# Made-up admissions for the tests: (repeat, admission date, home code, facility,
# specialty code, age, sex). Each line is repeated with fresh admission numbers.
LINES = [
    (30, D(2023, 1, 1), "110001", "H1", "1", 40, "1"),
    (21, D(2023, 2, 28), "110001", "H2", "1", 120, "3"),
    (10, D(2023, 2, 10), "110001", "H2", "2", 0, "1"),
    (3, D(2023, 4, 10), "110001", "H9", "1", 40, None),
    (41, D(2023, 1, 10), "290001", "H2", "1", 40, "3"),
    (9, D(2023, 1, 10), "290001", "H2", "2", 5, "1"),
    (62, D(2023, 2, 10), "350001", "H2", "1", 40, "1"),
    (2, D(2023, 4, 10), "350001", "H1", "1", 40, "3"),
    (12, D(2023, 4, 10), "430001", "H9", "2", 5, "1"),
    (11, D(2023, 4, 10), "430001", "H1", "9", 40, "3"),
    (51, D(2023, 4, 10), None, "H1", "1", 40, "1"),
    (5, D(2018, 12, 31), "110001", "H1", "2", 5, "1"),
    (1, None, "990001", "H1", "1", 40, "1"),
    (4, D(2023, 1, 10), "350001", "H2", "1", None, "1"),
    (2, D(2023, 1, 10), "350001", "H2", "1", 121, "1"),
]

FACILITIES = [("H1", "110001", "Alfa hospital"), ("H2", "350001", "Beta hospital")]
# The second name carries an apostrophe on purpose.
SPECIALTIES = [("1", "Surgery"), ("2", "Children's")]
PLACE_NAMES = [(1100017, "Alfa"), (3500017, "São Beta")]


def admission_rows(lines=LINES):
    rows, n = [], 0
    for repeat, day, origin, cnes, espec, age, sex in lines:
        for _ in range(repeat):
            n += 1
            rows.append((f"{n:013d}", day, origin, cnes, espec, age, sex))
    return rows


ADMISSIONS_DDL = "n_aih string, dt_inter date, munic_res string, cnes string, espec string, idade int, sexo string"


def golden(spark, drop=()):
    frame = spark.createDataFrame(admission_rows(), ADMISSIONS_DDL)
    if drop:
        frame = frame.drop(*drop)
    facilities = spark.createDataFrame(FACILITIES, "cnes string, munic_mov string, nome_fantasia string")
    specialties = spark.createDataFrame(SPECIALTIES, "espec string, descricao string")
    return admissions_from(frame), facilities, specialties
