"""Decide per logged response whether it is ingested, fails the run or is skipped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPT, FAIL, SKIP = "accept", "fail", "skip"


def http_decision(status="status") -> Column:
    """'accept' for 200; 'fail' for 4xx, 5xx or no response; 'skip' otherwise."""
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s == 200, ACCEPT)
        .when(s.isNull() | s.between(400, 599), FAIL)
        .otherwise(SKIP)
    )


def accept_responses(responses: DataFrame) -> DataFrame:
    """Keep status-200 responses; raise naming the URL and the status, or the cause if
    nothing answered, on a failure.

    The check sits in the filter itself, so it cannot be pruned away.
    """
    decision = http_decision("status")
    cause = F.col("error") if "error" in responses.columns else F.lit(None).cast("string")
    failure = F.raise_error(
        F.concat(
            F.lit("request failed: "),
            F.coalesce(F.concat(F.lit("HTTP "), F.col("status").cast("string")), F.concat(F.lit("no response ("), cause, F.lit(")")), F.lit("no response")),
            F.lit(" from "),
            F.coalesce(F.col("url"), F.lit("<unknown url>")),
        )
    )
    return responses.where(F.when(decision == FAIL, failure).otherwise(decision == ACCEPT))


def require_records(parsed: DataFrame) -> DataFrame:
    """The pages as they are; raise naming the URL if a body is no list of records."""
    failure = F.raise_error(F.concat(F.lit("bad response: body is "), F.col("problem"), F.lit(" from "), F.col("url")))
    return parsed.where(F.when(F.col("problem").isNotNull(), failure).otherwise(True))
