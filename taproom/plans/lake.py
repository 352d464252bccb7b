"""A lake: bronze, silver and gold zones under one root on any Hadoop filesystem.

Paths are URIs and are never handled with os.path, so a root may be
``s3a://bucket/lake``, ``abfss://…``, ``hdfs://…`` or ``file:///…``.
Storage credentials are left to the cluster (Hadoop's provider chain, the
instance role or the environment); nothing here sets keys.
"""

from __future__ import annotations

from dataclasses import dataclass

ZONES = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lake:
    root: str

    def zone(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self.zone("bronze")

    @property
    def silver(self) -> str:
        return self.zone("silver")

    @property
    def gold(self) -> str:
        return self.zone("gold")

    @property
    def reports(self) -> str:
        return self.zone("_reports")


def s3a_options(endpoint: str | None = None, region: str | None = None, path_style: bool = False) -> dict:
    """Hadoop settings for an S3-compatible store, to pass to the session builder.

    Credentials are not among them: S3A takes them from its provider chain.
    """
    opts = {"spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem"}
    if endpoint:
        opts["spark.hadoop.fs.s3a.endpoint"] = endpoint
    if region:
        opts["spark.hadoop.fs.s3a.endpoint.region"] = region
    if path_style:
        opts["spark.hadoop.fs.s3a.path.style.access"] = "true"
    return opts
