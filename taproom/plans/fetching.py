"""Fetch the current directory of every feed and land it in bronze."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taproom.operators import attempts as att
from taproom.operators.http import SKIP, accept_responses, http_decision, require_records
from taproom.operators.live import live_rows, replace_feeds
from taproom.plans.lake import Lake
from taproom.sources.rest import walk_pages
from taproom.sources.tables import DIRECTORY_FIELDS
from taproom.workdirs import new_path

_FIELDS = "page int, position int, " + ", ".join(f"{f} string" for f in DIRECTORY_FIELDS)


def fetch_feeds(spark: SparkSession, feeds: DataFrame, lake_root: str, timeout: float = 30.0, tasks: int | None = None) -> DataFrame:
    """Fetch all pages of each feed and make them its bronze; returns bronze as stored.

    ``feeds`` has feed, url (of its first page) and per_page. Every response is logged
    under the lake's reports (``fetch_log``) before anything is judged. A status from
    400 to 599, no response, or a body that is no list of records stops the job with an
    error that names the URL; bronze then stays as it was. A feed that gets any other
    status but 200, such as 204 for no content, keeps its bronze and is listed in
    ``fetch_skips``. All other feeds are replaced at once, when all their pages are in,
    also those that have no records any more.
    """
    lake, run = Lake(lake_root), uuid.uuid4().hex
    # Stored first, so that no later step or lost executor fetches anything again.
    walk_pages(feeds, timeout, tasks).write.parquet(path := new_path(spark, "fetched-pages"))
    responses = spark.read.parquet(path)
    logged = responses.drop("body").withColumn("run", F.lit(run))
    logged.write.mode("append").parquet(f"{lake.reports}/fetch_log")
    skips = logged.where(http_decision("status") == SKIP)
    skips.withColumn("reason", F.concat(F.lit("HTTP "), "status")).write.mode("append").parquet(f"{lake.reports}/fetch_skips")

    pages = accept_responses(responses).join(skips.select("feed"), "feed", "left_anti")
    pages = require_records(att.parse_pages(pages, "problem", "elements"))
    records = att.directory_columns(att.page_records(pages, "feed", "page"), "feed", "page", "position")
    whole = responses.select("feed").distinct().join(skips.select("feed"), "feed", "left_anti")
    replace_feeds(records, whole, lake.bronze)
    return read_feeds(spark, lake_root)


def read_feeds(spark: SparkSession, lake_root: str) -> DataFrame:
    """The directory that `fetch_feeds` last landed for each feed: feed, page, position and the 16 fields as text."""
    return live_rows(spark, Lake(lake_root).bronze, _FIELDS)
