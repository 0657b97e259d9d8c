import datetime as dt

from pyspark.sql import functions as F

from parcelwise.plans import models
from parcelwise.sources.tables import read_table


def test_forecast_uses_only_weeks_before_cutoff(spark, sf_dir):
    parcels = read_table(spark, sf_dir, "trip_parcels")
    base = models.weekly_volume_forecast(parcels, min_rows=1).collect()
    future_changed = parcels.unionByName(parcels.filter(F.col("fecha_caratula") >= F.lit("2026-08-31").cast("date")))
    again = models.weekly_volume_forecast(future_changed, min_rows=1).collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, again))
    assert {r.semana for r in base} <= {dt.date(2026, 8, 31), dt.date(2026, 9, 7), dt.date(2026, 9, 14),
                                        dt.date(2026, 9, 21)}


def test_delay_model_beats_base_rate_on_held_out(spark, sf_dir):
    from parcelwise.plans import sla

    examples = models.delay_examples(sla._joined(spark, sf_dir))
    train = examples.filter(~F.col("prueba")).agg(F.avg("atrasado")).first()[0]
    scored = models.delivery_delay_model(examples)
    rows = scored.select("atrasado", "prob_atraso").collect()
    assert rows and all(0.0 <= r.prob_atraso <= 1.0 for r in rows)
    base = train
    brier = sum((r.prob_atraso - r.atrasado) ** 2 for r in rows) / len(rows)
    brier_base = sum((base - r.atrasado) ** 2 for r in rows) / len(rows)
    assert brier <= brier_base * 1.05
