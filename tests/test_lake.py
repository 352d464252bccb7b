"""Zone paths and object-store settings of a lake."""

from taproom.plans.lake import Lake, s3a_options


def test_zone_paths_are_uris():
    lake = Lake("s3a://bucket/lake/")
    assert (lake.bronze, lake.silver, lake.gold) == (
        "s3a://bucket/lake/bronze", "s3a://bucket/lake/silver", "s3a://bucket/lake/gold")


def test_s3a_options_hold_no_credentials():
    opts = s3a_options(endpoint="s3.example.internal", region="eu-west-1", path_style=True)
    assert opts["spark.hadoop.fs.s3a.endpoint.region"] == "eu-west-1"
    assert opts["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert not any("key" in k for k in opts)
