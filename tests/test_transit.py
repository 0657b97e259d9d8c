"""Moves between branches; the scans are made up."""

import datetime as dt
import math
import random
import statistics

from parcelwise.plans.transit import branch_transit_times

SCHEMA = "gui_numero long, chk_codigo string, chk_fecha timestamp_ntz, sucursal string"


def plain(rows):
    by_waybill, moves = {}, {}
    for g, _, t, s in rows:
        if s is not None:
            by_waybill.setdefault(g, set()).add((t, s))
    for g, scans in by_waybill.items():
        scans = sorted(scans)
        for (t, a), (u, b) in zip(scans, scans[1:]):
            if a != b:
                moves.setdefault((a, b), []).append(((u - t).total_seconds() / 3600, g))
    out = {}
    for pair, found in moves.items():
        hours = sorted(h for h, _ in found)
        out[pair] = (len(hours), len({g for _, g in found}), statistics.median(hours), hours[math.ceil(len(hours) * 9 / 10) - 1])
    return out


def computed(spark, rows):
    return {(r.origen, r.destino): (r.movimientos, r.envios, r.mediana_horas, r.p90_horas)
            for r in branch_transit_times(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_scans_at_one_branch_are_no_move(spark):
    at = lambda hour: dt.datetime(2026, 3, 2, hour)
    rows = [(1, "AS", at(8), "A"), (1, "RC", at(10), "A"), (1, "DL", at(13), "B"), (1, "XX", at(13), "B"), (2, "AS", at(9), None), (2, "AS", at(9), "A")]
    assert computed(spark, rows) == {("A", "B"): (1, 1, 3.0, 3.0)}


def test_transit_times_match_a_plain_count(spark):
    """Half of all moves are between two branches."""
    rng = random.Random(9)
    rows = []
    for g in range(1500):
        at = dt.datetime(2026, 3, 1)
        for i in range(rng.randrange(1, 7)):
            at += dt.timedelta(seconds=rng.choice([0, 60, 3600, rng.randrange(400_000)]))
            rows.append((g, "RC", at, "AB"[i % 2] if g % 2 else rng.choice([None, *"ABCD"])))
    got, expected = computed(spark, rows + rows[:500]), plain(rows)
    assert got.keys() == expected.keys()
    for pair, (moves, waybills, median, p90) in expected.items():
        assert got[pair][:2] == (moves, waybills)
        assert math.isclose(got[pair][2], median, abs_tol=1e-9) and math.isclose(got[pair][3], p90, abs_tol=1e-9)
