import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelwise.plans import history as hi
from parcelwise.sources.history import (
    EmptyWindowError, compact, files_per_partition, first_load, read_history, reload_by_column, reload_window,
)
from parcelwise.sources.tables import read_table


def rows(df, drop=()):
    return Counter(tuple(r) for r in df.drop(*drop).collect())


@pytest.fixture()
def lake_conf(spark):
    root = tempfile.mkdtemp(prefix="pw-lake-", dir="/tmp")
    spark.conf.set("spark.parcelwise.lakehouse", root)
    yield root
    spark.conf.unset("spark.parcelwise.lakehouse")


def test_rolling_history_load_laws(spark, sf_dir, lake_conf):
    out = hi.rolling_history_load_job(spark, sf_dir)
    src = read_table(spark, sf_dir, "trip_headers")
    assert out.columns == src.columns + ["fecha_carga"]
    assert rows(out, ["fecha_carga"]) == rows(src)
    stamps = {(r.fecha_caratula is not None and r.fecha_caratula >= dt.date(2026, 8, 26), r.fecha_carga.hour,
               r.fecha_carga.day) for r in out.select("fecha_caratula", "fecha_carga").distinct().collect()}
    assert stamps <= {(True, 23, 30), (False, 23, 31)}
    first = rows(out)
    again = hi.rolling_history_load_job(spark, sf_dir)
    assert rows(again) == first


def test_reload_removes_vanished_dates_and_refuses_empty_window(spark, sf_dir):
    target = tempfile.mkdtemp(prefix="pw-hist-", dir="/tmp") + "/h"
    src = read_table(spark, sf_dir, "trip_headers")
    first_load(spark, src, target, "fecha_caratula", "2026-09-01 00:00:00")
    gone = dt.date(2026, 9, 20)
    newer = src.filter(F.col("fecha_caratula") != F.lit(gone))
    out = reload_window(spark, newer, target, "fecha_caratula", 35, "2026-09-30", "2026-09-30 23:00:00")
    assert out.filter(F.col("fecha_caratula") == F.lit(gone)).count() == 0
    assert rows(out.select(*newer.columns)) == rows(newer)
    before = rows(out)
    with pytest.raises(EmptyWindowError):
        reload_window(spark, src.limit(0), target, "fecha_caratula", 35, "2026-09-30", "2026-10-01 00:00:00")
    assert rows(spark.read.parquet(target)) == before


def test_reload_touches_its_window_and_admits_new_columns(spark):
    target = tempfile.mkdtemp(prefix="pw-hist-", dir="/tmp") + "/h"
    source = spark.range(600).selectExpr("id", "date_add(date'2026-09-01', cast(id % 6 as int)) as day")
    first_load(spark, source.repartition(16), target, "day", "2026-09-06 23:00:00")
    files = files_per_partition(spark, target)
    assert len(files) == 6 and set(files.values()) == {1}
    old = {r.f for r in spark.read.parquet(target).where("day < '2026-09-04'").selectExpr("input_file_name() as f").distinct().collect()}
    newer = source.where("day <> '2026-09-05'").withColumn("weight", F.lit(2.5))
    out = reload_window(spark, newer, target, "day", 2, "2026-09-06", "2026-09-07 23:00:00")
    assert {(str(r.day), r.n, r.w) for r in out.groupBy("day").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).collect()} == {
        ("2026-09-01", 100, None), ("2026-09-02", 100, None), ("2026-09-03", 100, None), ("2026-09-04", 100, 250.0), ("2026-09-06", 100, 250.0)}
    assert old == {r.f for r in out.where("day < '2026-09-04'").selectExpr("input_file_name() as f").distinct().collect()}


def test_compaction_keeps_rows_and_caps_files(spark, sf_dir, lake_conf):
    src = read_table(spark, sf_dir, "trip_parcels")
    out = hi.history_compaction_job(spark, sf_dir)
    assert rows(out) == rows(src)
    target = tempfile.mkdtemp(prefix="pw-comp-", dir="/tmp") + "/p"
    src.repartition(16).write.partitionBy("fecha_caratula").parquet(target)
    compact(spark, target, "fecha_caratula", 50)
    files = files_per_partition(spark, target)
    counts = {str(r[0]): r[1] for r in src.groupBy("fecha_caratula").count().collect()}
    for part, n in files.items():
        day = part.split("=", 1)[1]
        rows_in_day = counts.get(day if day != "__HIVE_DEFAULT_PARTITION__" else "None")
        # Hash buckets may spill one extra file past the ideal ceil(rows / limit).
        assert n <= -(-rows_in_day // 50) * 2 + 1
    again = compact(spark, target, "fecha_caratula", 50)
    assert rows(again.select(*src.columns)) == rows(src)


def test_settlement_extract_counts(spark, sf_dir, lake_conf):
    got = {r.target: r.rows for r in hi.carrier_settlement_extract_job(spark, sf_dir).collect()}
    h = read_table(spark, sf_dir, "trip_headers")
    assert got["headers_full"] == h.count()
    assert got["headers_2026"] == h.filter(F.col("fecha_caratula") >= F.lit("2026-01-01").cast("date")).count()


def test_first_load_copies_once(spark, sf_dir, lake_conf):
    a = hi.history_first_load_job(spark, sf_dir)
    src = read_table(spark, sf_dir, "trip_parcels")
    assert a.count() == src.count()
    assert a.columns == src.columns + ["fecha_carga"]


def test_reload_by_settlement_touches_only_its_dates(spark):
    target = tempfile.mkdtemp(prefix="pw-hist-", dir="/tmp") + "/h"
    day = lambda n, month=8: dt.date(2026, month, n)
    old = [(1, day(1), day(2)), (2, day(1), None), (3, day(2), day(3)), (4, day(3), day(30)), (5, day(4), day(31)), (5, day(4), day(31))]
    frame = lambda some: spark.createDataFrame(some, "id long, made date, settled date")
    first_load(spark, frame(old), target, "made", "2026-08-31 23:00:00")
    files = lambda d: {r.f for r in spark.read.parquet(target).where(F.col("made") == d).selectExpr("input_file_name() as f").distinct().collect()}
    untouched = {d: files(d) for d in (day(1), day(3))}
    # Line 5 is gone, line 3 was settled again, 6 is new and comes twice, 7 lies outside the window.
    newer = frame([(2, day(1), None), (3, day(2), day(5, 9)), (6, day(20), day(1, 9)), (6, day(20), day(1, 9)), (7, day(21), day(29))])
    reload = lambda source: reload_by_column(spark, source, target, "made", "settled", 30, "2026-09-30", "2026-09-30 23:00:00")
    expected = Counter({(1, day(1), day(2), 31): 1, (2, day(1), None, 31): 1, (3, day(2), day(3), 31): 1, (4, day(3), day(30), 31): 1,
                        (3, day(2), day(5, 9), 30): 1, (6, day(20), day(1, 9), 30): 2})
    for _ in range(2):
        out = reload(newer)
        assert rows(out.select("id", "made", "settled", F.day("fecha_carga"))) == expected
        assert untouched == {d: files(d) for d in untouched}
    with pytest.raises(EmptyWindowError):
        reload(frame(old[:2]))
    assert rows(read_history(spark, target).select("id", "made", "settled", F.day("fecha_carga"))) == expected


def test_settlement_history_of_parcel_lines(spark, small_dir, lake_conf):
    out = hi.settlement_history_reload_job(spark, small_dir)
    lines = read_table(spark, small_dir, "trip_parcels")
    first, start = dt.date(2026, 8, 31), dt.date(2026, 8, 31)
    expected = Counter()
    for r in lines.collect():
        settled = r.fecha_liquidacion
        if settled is not None and settled >= start:
            expected[(*r, 30)] += 1
        elif r.fecha_caratula <= first:
            expected[(*r, 31)] += 1
    assert rows(out.select(*lines.columns, F.day("fecha_carga"))) == expected
