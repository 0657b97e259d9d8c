import pytest

from parcelwise.plans import reference_sql
from parcelwise.plans import sla
from tests.oracle import duck_rows

JOBS = {
    "sla_shipments": sla.sla_shipments_job,
    "shipment_milestones": sla.shipment_milestones_job,
    "sla_compliance": sla.sla_compliance_job,
    "data_calendar": sla.data_calendar_job,
    "business_day_lead_times": sla.business_day_lead_times_job,
    "sla_monthly_scorecard": sla.sla_monthly_scorecard_job,
    "latest_shipment_status": sla.latest_shipment_status_job,
    "sla_volume": sla.sla_volume_job,
}


def test_calendar_week_numbers(spark):
    cal = sla.data_calendar(
        spark.createDataFrame([("2026-01-01",), ("2026-01-12",)], "vl_fecha_ge string").selectExpr(
            "cast(vl_fecha_ge as date) as vl_fecha_ge"),
        sla.holidays_frame(spark))
    rows = {r.fecha.isoformat(): r for r in cal.collect()}
    assert rows["2026-01-05"].semana == 2
    assert rows["2026-01-01"].habil is False  # holiday
    assert rows["2026-01-09"].habil is True and rows["2026-01-10"].habil is False
    assert rows["2026-01-05"].nombre_mes == "enero"


def test_quantiles_within_rank_tolerance(spark, sf_dir):
    got = {r.sucursal: r for r in sla.approx_lead_time_quantiles_job(spark, sf_dir).collect()}
    sql = reference_sql("sla_compliance").split("v AS (")[0].rstrip().rstrip(",")
    _, rows = duck_rows(sql + """
        SELECT sucursal, date_diff('day', vl_fecha_ge, fecha_entrega) AS d FROM j
        WHERE fecha_entrega IS NOT NULL AND date_diff('day', vl_fecha_ge, fecha_entrega) >= 0""", sf_dir)
    groups = {}
    for suc, d in rows:
        groups.setdefault(suc, []).append(d)
    assert set(groups) == set(got)
    for suc, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[suc].n == n
        for q, v in ((0.5, got[suc].p50), (0.9, got[suc].p90), (0.99, got[suc].p99)):
            import math
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (suc, q, v)
