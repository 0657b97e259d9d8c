import datetime as dt
import re
import tempfile
from collections import Counter

import pytest

from parcelwise.streaming import feeds, reference_sql
from tests.oracle import assert_same

JOBS = {
    "checkpoint_stream_milestones": feeds.checkpoint_stream_milestones_job,
    "route_stream_daily_totals": feeds.route_stream_daily_totals_job,
    "claim_stream_latest": feeds.claim_stream_latest_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_result_matches_batch_sql(spark, sf_dir, name):
    assert_same(JOBS[name](spark, sf_dir), reference_sql(name), sf_dir)


def test_restart_does_not_double_count(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="pw-lake-", dir="/tmp")
    spark.conf.set("spark.parcelwise.lakehouse", root)
    try:
        first = Counter(tuple(r) for r in feeds.route_stream_daily_totals_job(spark, sf_dir).collect())
        again = Counter(tuple(r) for r in feeds.route_stream_daily_totals_job(spark, sf_dir).collect())
    finally:
        spark.conf.unset("spark.parcelwise.lakehouse")
    assert first == again


def test_folder_feed_resumes_with_late_and_repeated_rows(spark, tmp_path):
    # Made-up checkpoints: each list of (waybill, code, day of January) arrives as one file.
    def arrive(*rows):
        spark.createDataFrame([(g, c, dt.datetime(2026, 1, d)) for g, c, d in rows],
                              "gui_numero long, chk_codigo string, chk_fecha timestamp_ntz").coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/checkpoints.parquet")

    def current():
        stream = feeds.feed(spark, str(tmp_path), "checkpoints", files_per_trigger=1)
        feeds.run_to_end(feeds.checkpoint_milestones(stream), f"{tmp_path}/out", f"{tmp_path}/ckpt")
        rows = feeds.current_rows(spark, f"{tmp_path}/out", ["gui_numero"],
                                  ["gui_numero", "primer_ge", "ultimo_codigo", "entrega", "eventos"]).collect()
        return {r[0]: (r[1] and r[1].day, r[2], r[3] and r[3].day, r[4]) for r in rows}

    arrive((1, "GE", 5), (2, "GE", 6))
    arrive((1, "DL", 9), (1, "GE", 5))
    assert current() == {1: (5, "DL", 9, 2), 2: (6, "GE", None, 1)}
    arrive((1, "GE", 3), (1, "DL", 9), (2, "DL", 8), (3, "PI", 1))
    assert current() == {1: (3, "DL", 9, 3), 2: (6, "DL", 8, 2), 3: (None, "PI", None, 1)}


def test_a_read_touches_the_snapshot_and_newer_batches(spark, tmp_path):
    table = f"{tmp_path}/table"

    def arrive(batch, *rows):
        feeds.upsert_changelog(table)(spark.createDataFrame(rows, "key long, value string"), batch)

    def read():
        return {r.key: r.value for r in feeds.current_rows(spark, table, ["key"], ["key", "value"]).collect()}

    for batch in range(3):
        arrive(batch, (1, f"a{batch}"), (None, f"n{batch}"), (10 + batch, "x"))
    feeds.take_snapshot(spark, table, ["key"], every=4)
    assert feeds.last_snapshot(spark, table) is None
    feeds.take_snapshot(spark, table, ["key"], every=3)
    expected = {1: "a2", None: "n2", 10: "x", 11: "x", 12: "x"}
    assert feeds.last_snapshot(spark, table) == 2 and read() == expected
    arrive(3, (1, "a3"))
    arrive(3, (1, "b3"))  # A batch that is replayed after a failure replaces its own rows.
    (tmp_path / "table" / "snapshots" / "upto=3").mkdir()  # A snapshot that was broken off.
    assert read() == expected | {1: "b3"}
    plan = feeds.current_rows(spark, table, ["key"], ["key", "value"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(batch_id#\d+\), \(batch_id#\d+ > 2\)\]", plan)
    feeds.take_snapshot(spark, table, ["key"], every=1)
    assert feeds.last_snapshot(spark, table) == 3 and read() == expected | {1: "b3"}
