"""Snapshot operators over bronze rows: latest snapshot, one record per id, pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taproom.sources.tables import DIRECTORY_FIELDS

# The 15 fields that can change for one id.
ATTRIBUTE_FIELDS = tuple(f for f in DIRECTORY_FIELDS if f != "id")


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """Rows of the greatest snapshot_date.

    The date is a scalar subquery, pushed to the scan as a runtime filter.
    """
    return raw.where(F.col("snapshot_date") == raw.select(F.max("snapshot_date")).scalar())


def two_latest_dates(raw: DataFrame) -> tuple:
    """(older, latest) of the two greatest snapshot dates; one date is used twice."""
    dates = [r[0] for r in raw.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).limit(2).collect()]
    if not dates:
        raise ValueError("the table holds no snapshot")
    return (dates[-1], dates[0])


def record_order(*extra_first: str) -> Column:
    """Sort key of a record: landed_at, then the 16 fields as binary text, null lowest."""
    return F.struct(*extra_first, "landed_at", *DIRECTORY_FIELDS)


def dedup_snapshots(raw: DataFrame) -> DataFrame:
    """One record per (snapshot_date, id): the greatest landed_at, ties broken by
    the greatest 16-field text with null lowest. Exact repeats collapse.

    A map-side partial aggregate collapses repeats before the shuffle.
    """
    best = raw.groupBy("snapshot_date", "id").agg(F.max(record_order()).alias("r"))
    return best.select(
        *[F.col(f"r.{f}").alias(f) for f in DIRECTORY_FIELDS],
        "snapshot_date",
        F.col("r.landed_at").alias("landed_at"),
    )


def snapshot_dates(raw: DataFrame) -> DataFrame:
    """Distinct snapshot dates with their predecessor, next date and 1-based index.

    One row per snapshot date: small and bounded by the calendar, so the
    ordering window without partitioning runs on a handful of rows.
    """
    w = Window.orderBy("snapshot_date")
    return (
        raw.select("snapshot_date").distinct()
        .select(
            "snapshot_date",
            F.lag("snapshot_date").over(w).alias("prev_date"),
            F.lead("snapshot_date").over(w).alias("next_date"),
            F.row_number().over(w).alias("snapshot_index"),
        )
    )


def with_dates(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Attach prev/next date and index to rows; the dates table is one row per
    snapshot, so it is broadcast."""
    return df.join(F.broadcast(dates), "snapshot_date")


def both_roles(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Each row twice: as 'now' of the pair ending at its snapshot and as
    'prev' of the pair starting there (pairs past either end are dropped).

    Adds pair_date (the later snapshot of the pair), pair_prev and is_now.
    One pass over the rows, so the caller groups once instead of joining
    two copies.
    """
    roles = F.explode(F.array(
        F.struct(F.col("snapshot_date").alias("pair_date"), F.col("prev_date").alias("pair_prev"),
                 F.lit(True).alias("is_now")),
        F.struct(F.col("next_date").alias("pair_date"), F.col("snapshot_date").alias("pair_prev"),
                 F.lit(False).alias("is_now")),
    ))
    keep = [c for c in df.columns if c != "snapshot_date"]
    out = with_dates(df, dates).select(*keep, roles.alias("_r")).select(
        *keep, "_r.pair_date", "_r.pair_prev", "_r.is_now")
    return out.where(F.col("pair_date").isNotNull() & F.col("pair_prev").isNotNull())


def consecutive_pairs(dedup: DataFrame, dates: DataFrame) -> DataFrame:
    """Each id's record in each pair of consecutive snapshots, side by side.

    Columns: snapshot_date, prev_date, id, now (struct or null), prev (struct
    or null). One grouping by (pair, id) over the records in both roles;
    every group holds at most two rows.
    """
    fields = F.struct(*ATTRIBUTE_FIELDS)
    roles = both_roles(dedup.select("snapshot_date", "id", fields.alias("rec")), dates)
    return roles.groupBy(
        F.col("pair_date").alias("snapshot_date"), F.col("pair_prev").alias("prev_date"), "id"
    ).agg(
        F.max(F.when(F.col("is_now"), F.col("rec"))).alias("now"),
        F.max(F.when(~F.col("is_now"), F.col("rec"))).alias("prev"),
    )
