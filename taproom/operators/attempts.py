"""Fetch attempts: parse logged pages, settle each attempt, unpack its records.

An attempt is 'skipped' when any of its requests got 204 (no content),
otherwise 'rejected' when any request got no response, a status other than
200, or a body that is not a JSON array of objects, otherwise 'accepted'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taproom.functions.json_text import parsed_body
from taproom.sinks.files import CSV_RECORDS_PER_FILE
from taproom.sources.files import CSV_OPTIONS
from taproom.sources.tables import DIRECTORY_FIELDS

ACCEPTED, SKIPPED, REJECTED = "accepted", "skipped", "rejected"


def distinct_requests(pages: DataFrame) -> DataFrame:
    """Log rows with one row per request; rows that repeat a request are exact copies."""
    return pages.dropDuplicates(["request_id"]) if "request_id" in pages.columns else pages


def parse_pages(pages: DataFrame, *found: str, keep_body: bool = False) -> DataFrame:
    """Put what one parse of each body finds in place of the body: problem,
    n_elements and elements, or the given ones of these and kinds."""
    found = found or ("problem", "n_elements", "elements")
    kept = [c for c in pages.columns if keep_body or c != "body"]
    return pages.withColumn("_p", parsed_body("body", *found)).select(*kept, *[F.col(f"_p.{f}").alias(f) for f in found])


def _page_fault():
    s = F.col("status")
    return (
        F.when(s.isNull(), F.concat(F.lit("no response: "), F.coalesce(F.col("error"), F.lit("unknown error"))))
        .when(s != 200, F.concat(F.lit("HTTP "), s.cast("string")))
        .when(F.col("problem").isNotNull(), F.concat(F.lit("body "), F.col("problem")))
    )


def attempt_outcomes(parsed: DataFrame) -> DataFrame:
    """One row per attempt_id: outcome and reason (null when accepted).

    A small aggregate (one row per attempt) with map-side combine, so a
    very large attempt does not land in one task.
    """
    fault = _page_fault()
    skipped_page = F.min(F.when(F.col("status") == 204, F.col("page")))
    faulty = F.min(F.when(fault.isNotNull(), F.struct(F.col("page"), fault.alias("fault"))))
    agg = parsed.groupBy("attempt_id").agg(skipped_page.alias("_skip"), faulty.alias("_fault"))
    outcome = (
        F.when(F.col("_skip").isNotNull(), F.lit(SKIPPED))
        .when(F.col("_fault").isNotNull(), F.lit(REJECTED))
        .otherwise(F.lit(ACCEPTED))
    )
    reason = (
        F.when(F.col("_skip").isNotNull(), F.concat(F.lit("page "), F.col("_skip").cast("string"), F.lit(": no content (204)")))
        .when(F.col("_fault").isNotNull(), F.concat(F.lit("page "), F.col("_fault.page").cast("string"), F.lit(": "), F.col("_fault.fault")))
    )
    return agg.select("attempt_id", outcome.alias("outcome"), reason.alias("reason"))


def accepted_pages(parsed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pages of accepted attempts (a semi join on the per-attempt outcomes;
    adaptive execution broadcasts the outcomes when they are small)."""
    ok = outcomes.where(F.col("outcome") == ACCEPTED).select("attempt_id")
    return parsed.join(ok, "attempt_id", "left_semi")


def page_records(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per array element: the kept columns, position (1-based) and the
    element's field map ``fields``."""
    return pages.select(*keep, F.posexplode("elements").alias("_pos", "fields")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("position"), "fields"
    )


def directory_columns(records: DataFrame, *keep: str) -> DataFrame:
    """Project the 16 directory fields out of the field map."""
    return records.select(*keep, *[F.col("fields")[f].alias(f) for f in DIRECTORY_FIELDS])


def bronze_records(parsed: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Bronze rows: attempt_id, page, position and the 16 fields as text, for every
    element of every page of every accepted attempt."""
    outcomes = attempt_outcomes(parsed) if outcomes is None else outcomes
    records = page_records(accepted_pages(parsed, outcomes), "attempt_id", "page")
    return directory_columns(records, "attempt_id", "page", "position")


#: How landed attempts mark a null, so that it differs from an empty string.
_NULL = {"nullValue": "\\N"}


def land_attempts(records: DataFrame, bronze: str) -> None:
    """Write each attempt's bronze rows as one CSV snapshot, replacing only the attempts given."""
    (
        records.hint("rebalance", "attempt_id").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS | _NULL | {"emptyValue": '""'}).option("maxRecordsPerFile", CSV_RECORDS_PER_FILE)
        .partitionBy("attempt_id").csv(bronze)
    )


def read_attempts(spark: SparkSession, bronze: str, attempts: DataFrame) -> DataFrame:
    """The bronze rows stored for the given attempts: attempt_id, page, position and the 16 fields as text."""
    fields = ", ".join(f"`{f}` string" for f in DIRECTORY_FIELDS)
    stored = spark.read.options(**CSV_OPTIONS | _NULL).schema(f"page int, position int, {fields}, attempt_id bigint").csv(bronze)
    return stored.join(attempts.select("attempt_id"), "attempt_id", "left_semi").select(
        "attempt_id", "page", "position", *DIRECTORY_FIELDS)
