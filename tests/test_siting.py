"""New service sites against a plain search over every place."""

import math
from collections import defaultdict

from careflow.operators.geo import EARTH_RADIUS_KM, box_centres
from careflow.plans import analyses, geo


def _km(a, b):
    (lon1, lat1), (lon2, lat2) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(h))


def test_sites_save_the_most_kilometres(spark, sf0001):
    centres = {r["code"]: (r["lon"], r["lat"]) for r in box_centres(geo.load_boundaries(spark, sf0001)).collect()}
    treating, patients = defaultdict(set), defaultdict(list)
    for r in analyses.cohort_flows(spark, sf0001).where("specialty is not null").collect():
        treating[r["specialty"]].add(r["destination"])
        if r["is_migrant"] and r["origin"] in centres and r["destination"] in centres:
            patients[r["specialty"]].append([r["origin"], _km(centres[r["origin"]], centres[r["destination"]])])
    got = defaultdict(list)
    for r in geo.service_siting(spark, sf0001).orderBy("specialty", "site_rank").collect():
        got[r["specialty"]].append(r)
    origins = {o for rows in patients.values() for o, _ in rows}
    km = {o: {c: _km(centres[o], at) for c, at in centres.items()} for o in origins}
    for specialty in sorted(patients)[:4]:
        rows = patients[specialty]
        for rank, site in enumerate(got[specialty], 1):
            saved = {c: sum(max(0, d - km[o][c]) for o, d in rows) for c in centres.keys() - treating[specialty]}
            most = max(saved.values())
            best = min(c for c, s in saved.items() if s > most - 0.001)
            assert (site["site_rank"], site["site"]) == (rank, best)
            assert math.isclose(site["saved_km"], saved[best], rel_tol=1e-9)
            assert site["patients"] == sum(km[o][best] < d for o, d in rows)
            rows = [[o, min(d, km[o][best])] for o, d in rows]
        left = max(sum(max(0, d - km[o][c]) for o, d in rows) for c in centres.keys() - treating[specialty])
        assert len(got[specialty]) == 5 or left < 0.001


def test_closing_a_hub_sends_its_patients_where_others_go(spark, sf0001):
    centres = {r["code"]: (r["lon"], r["lat"]) for r in box_centres(geo.load_boundaries(spark, sf0001)).collect()}
    rows = geo.hub_closure_scenario(spark, sf0001).collect()
    hub = rows[0]["hub"]
    chosen, treating = defaultdict(lambda: defaultdict(int)), defaultdict(lambda: defaultdict(int))
    for r in analyses.cohort_flows(spark, sf0001).where("destination is not null").collect():
        chosen[r["specialty"], r["origin"]][r["destination"]] += 1
        if r["destination"] != hub:
            treating[r["specialty"]][r["destination"]] += 1
    got = defaultdict(dict)
    for r in rows:
        got[r["specialty"], r["origin"]][r["destination"]] = r["patients"]
        if r["origin"] in centres and r["destination"] in centres:
            assert math.isclose(r["km_after"], _km(centres[r["origin"]], centres[r["destination"]]), abs_tol=1e-6)
    assert set(got) == {k for k, places in chosen.items() if hub in places}
    for (specialty, origin), places in got.items():
        weights = {d: n for d, n in chosen[specialty, origin].items() if d != hub}
        others = treating[specialty]
        near = None
        if others:
            start = origin if origin in centres else hub
            near = min(others, key=lambda d: (_km(centres[start], centres[d]) if d in centres else math.inf, -others[d], d))
        weights[near] = weights.get(near, 0) + 1
        moved = chosen[specialty, origin][hub]
        assert places.keys() == weights.keys()
        assert all(math.isclose(places[d], moved * n / sum(weights.values())) for d, n in weights.items())
