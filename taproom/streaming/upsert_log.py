"""An idempotent per-batch log of changed rows, and its current view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def log_batch(path: str):
    """A foreachBatch writer: the batch's rows go to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

    return write


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest logged row per key (keys compared with null as a value)."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
