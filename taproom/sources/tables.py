"""Load the directory tables stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 16 text fields of a directory record, in the order the feeds use.
DIRECTORY_FIELDS = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3",
    "city", "state_province", "postal_code", "country", "longitude",
    "latitude", "phone", "website_url", "state", "street",
)
# The four grouping and partition keys of the directory.
LOCATION_KEYS = ("brewery_type", "country", "state_province", "city")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def brewery_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze snapshot rows of every kept snapshot."""
    return read_table(spark, tables_dir, "brewery_raw")


def api_pages(spark: SparkSession, tables_dir: str, status: int | None = None) -> DataFrame:
    """Logged API responses, one row per request, of all or one status. Log copies
    share a request_id and are alike, so the status is tested before they meet."""
    pages = read_table(spark, tables_dir, "api_pages")
    if status is not None:
        pages = pages.where(pages["status"] == status)
    return pages.dropDuplicates(["request_id"])


def task_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduler task attempts; log copies share an attempt_id."""
    return read_table(spark, tables_dir, "task_runs").dropDuplicates(["attempt_id"])


def catchup_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged API responses of the attempts in catchup_runs, one row per request."""
    return read_table(spark, tables_dir, "catchup_pages").dropDuplicates(["request_id"])


def catchup_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task attempts of further feeds, and fetches made later for past days (run_type backfill)."""
    return read_table(spark, tables_dir, "catchup_runs").dropDuplicates(["attempt_id"])


def type_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known brewery type codes (a small fixed table)."""
    return read_table(spark, tables_dir, "type_codes")
