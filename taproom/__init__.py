"""taproom: a PySpark library for layered (bronze / silver / gold) directory lakes.

It reads paged JSON feeds of a brewery directory, lands them as raw CSV
snapshots (bronze), converts them to partitioned Parquet (silver) and stores
grouped counts (gold), and it carries the audits and history jobs that a team
running such a lake needs: feed health, scheduler runs, snapshot history,
data quality and a few approximate and spatial reports.

Every job is a function over DataFrames or over a folder of Parquet tables,
and uses the caller's SparkSession without changing its settings.
"""

import sys

from pyspark import cloudpickle

# Executors may not have this package on their import path; Python UDFs and
# data sources defined here are then shipped to them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
