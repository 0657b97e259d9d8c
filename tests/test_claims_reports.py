import math

import pytest

from parcelwise.plans import claims as cl
from parcelwise.plans import reports as rp
from tests.oracle import duck_rows

JOBS = {
    "clean_claims": cl.clean_claims_job,
    "enrich_claims": cl.enrich_claims_job,
    "claim_final_state": cl.claim_final_state_job,
    "claim_cost_by_driver": cl.claim_cost_by_driver_job,
    "branch_daily_volume": rp.branch_daily_volume_job,
    "shipper_top_k": rp.shipper_top_k_job,
    "carrier_cost_ranking": rp.carrier_cost_ranking_job,
    "shipper_running_volume": rp.shipper_running_volume_job,
    "redelivered_waybills": rp.redelivered_waybills_job,
    "late_arrival_report": rp.late_arrival_report_job,
    "duplicate_row_audit": rp.duplicate_row_audit_job,
    "parcel_quarantine": rp.parcel_quarantine_job,
    "parcel_dimensions": rp.parcel_dimensions_job,
    "branch_dimension": rp.branch_dimension_job,
    "rate_card_overlap_check": rp.rate_card_overlap_check_job,
}


def test_approx_distinct_within_five_percent(spark, sf_dir):
    got = {(r.prov_codigo, r.mes): r.waybills for r in rp.approx_distinct_waybills_job(spark, sf_dir).collect()}
    _, rows = duck_rows("SELECT prov_codigo, strftime(fecha_caratula, '%Y%m'), count(DISTINCT gui_numero) "
                        "FROM trip_parcels GROUP BY 1, 2", sf_dir)
    assert len(rows) == len(got)
    for prov, mes, exact in rows:
        assert abs(got[(prov, mes)] - exact) <= 0.05 * exact


def test_plate_clusters_against_union_find(spark, sf_dir):
    got = {r.legajo_nro: (r.cluster, r.staff, r.plates) for r in rp.plate_driver_clusters_job(spark, sf_dir).collect()}
    _, rows = duck_rows("SELECT legajo_nro, NULLIF(upper(regexp_replace(replace(patente, 'SDD-', ''), '\\s+', '', 'g')), '') "
                        "FROM staff_jobs", sf_dir)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for leg, plate in rows:
        find(("L", leg))
        if plate is not None:
            parent[find(("L", leg))] = find(("P", plate))
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    expected = {}
    for members in comps.values():
        staff = sorted(n[1] for n in members if n[0] == "L")
        plates = [n for n in members if n[0] == "P"]
        for s in staff:
            expected[s] = (staff[0], len(staff), len(plates))
    assert got == expected


def test_overlap_pairs_on_made_up_intervals(spark):
    # Made-up rate rows: two identical open intervals, one touching, one disjoint.
    card = spark.createDataFrame(
        [("CEN", None, 1, "2026-01-01", None), ("CEN", None, 1, "2026-01-01", None),
         ("CEN", None, 1, "2025-01-01", "2026-01-01"), ("NOR", "AM", 0, "2025-01-01", "2025-02-01"),
         ("NOR", "AM", 0, "2025-02-02", "2025-03-01")],
        "sucursal string, turno string, distancia long, vigencia string, fin string",
    ).selectExpr("sucursal", "turno", "distancia", "cast(vigencia as date) vigencia", "cast(fin as date) fin")
    zones = spark.createDataFrame([], "prov_codigo string, zona_max long, tot_zona double, vigencia_desde date, "
                                      "vigencia_hasta date")
    got = [tuple(r) for r in rp.rate_card_overlap_check(card, zones).collect()]
    assert got == [("rutas", "CEN", 1, None, 3, 3)]
