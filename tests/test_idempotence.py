"""Re-applying work changes nothing: snapshot merges, gold updates and a
restarted stream."""

import os

import pytest
from pyspark.sql import functions as F

from taproom.operators.snapshots import dedup_snapshots, two_latest_dates
from taproom.plans import history
from taproom.plans.lake import Lake
from taproom.sources import tables
from taproom.streaming import jobs
from taproom.workdirs import new_path


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_merging_a_snapshot_twice_changes_nothing(spark, data_root):
    raw = tables.brewery_raw(spark, os.path.join(data_root, "sf0.001"))
    dedup = dedup_snapshots(raw)
    older, latest = two_latest_dates(raw)
    first = history.merge_snapshot(None, dedup.where(F.col("snapshot_date") == F.lit(older)))
    once = history.merge_snapshot(first, dedup.where(F.col("snapshot_date") == F.lit(latest)))
    twice = history.merge_snapshot(once, dedup.where(F.col("snapshot_date") == F.lit(latest)))
    assert _set(once) == _set(twice)
    # Out of order gives the same table.
    swapped = history.merge_snapshot(
        history.merge_snapshot(None, dedup.where(F.col("snapshot_date") == F.lit(latest))),
        dedup.where(F.col("snapshot_date") == F.lit(older)))
    assert _set(once) == _set(swapped)


def test_a_stored_directory_is_continued(spark, data_root):
    raw = tables.brewery_raw(spark, os.path.join(data_root, "sf0.001"))
    _, latest = two_latest_dates(raw)
    is_latest = F.col("snapshot_date") == F.lit(latest)
    root = new_path(spark, "directory")
    history.update_directory(spark, raw.where(~is_latest), root)
    continued = _set(history.update_directory(spark, raw.where(is_latest), root))
    assert continued == _set(history.update_directory(spark, raw, new_path(spark, "directory")))
    assert continued == _set(history.update_directory(spark, raw.where(is_latest), root))


def test_gold_update_is_applied_once(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    gold = history.incremental_gold_update(spark, tables_dir)
    lake_root = gold.inputFiles()[0].rsplit("/gold/", 1)[0]
    raw = tables.brewery_raw(spark, tables_dir)
    older, latest = two_latest_dates(raw)
    schema = gold.schema
    with pytest.raises(RuntimeError, match="applied"):
        history.apply_gold_update(spark, raw, Lake(lake_root), older, latest, schema)


def test_stream_restart_does_not_double_count(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    raw = tables.brewery_raw(spark, tables_dir)
    root = new_path(spark, "stream-restart")
    cut = raw.select(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    early = raw.where(F.unix_micros("landed_at") <= cut)
    late = raw.where(F.unix_micros("landed_at") > cut)
    early.coalesce(1).write.parquet(f"{root}/landing/0000")

    def run():
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing/*")
        return jobs.run_snapshot_gold_counts(spark, stream, f"{root}/checkpoint", f"{root}/out")

    run()
    late.coalesce(1).write.parquet(f"{root}/landing/0001")
    got = run()
    assert _set(got) == _set(history.gold_daily_counts(spark, tables_dir))
    # Running again with no new input leaves the result unchanged.
    assert _set(run()) == _set(got)


def test_counts_take_rows_in_any_order(spark):
    root = new_path(spark, "stream-late")
    schema = ("snapshot_date date, landed_at timestamp, brewery_type string, country string, "
              "state_province string, city string")
    # Batches of made-up rows: (snapshot_date, landed_at, city).
    batches = [
        [("2024-01-01", "2024-01-01 10:00:00", "Bonn"), ("2024-01-01", "2024-01-01 09:00:00", "")],
        [("2024-01-01", "2024-01-01 08:00:00", "Bonn"), (None, None, "Bonn")],
        [("2024-01-12", "2024-01-12 06:00:00", "Bonn")],  # closes 2024-01-01
        [("2024-01-01", "2024-01-10 06:00:00", "Bonn"), ("2024-01-12", "2024-01-12 05:00:00", "Bonn")],  # nine days late
        [("2024-01-12", "2024-02-01 06:00:00", None)],
    ]
    want = {}
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "d string, t string, city string").selectExpr(
            "cast(d as date) snapshot_date", "cast(t as timestamp) landed_at", "'micro' brewery_type",
            "'Germany' country", "cast(null as string) state_province", "city")
        df.coalesce(1).write.parquet(f"{root}/landing/{i:04d}")
        for day, _, city in rows:
            want[day, city or None] = want.get((day, city or None), 0) + 1
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing/*")
        got = jobs.run_snapshot_gold_counts(spark, stream, f"{root}/checkpoint", f"{root}/out").collect()
        assert {(r.snapshot_date and str(r.snapshot_date), r.city): r.count_breweries for r in got} == want
        assert len(got) == len(want)
    # The last batch replayed changes nothing, and each closed snapshot has one final part.
    jobs.add_snapshot_counts(f"{root}/out")(df, len(batches) - 1)
    state = jobs._latest_version(spark, f"{root}/out/snapshots", jobs._GOLD_STATE)
    again = {(r.snapshot_date and str(r.snapshot_date), r.city): r.count_breweries
             for r in jobs._counting_parts(spark, f"{root}/out", state).collect()}
    assert again == want | {(None, "Bonn"): 1}
    assert {str(r.snapshot_date): r.final for r in state.collect()} == {
        "2024-01-01": True, "2024-01-12": True, "None": False}
