"""Plan shape of every job: no cartesian or nested-loop joins anywhere, and
Python only in the jobs that parse bodies or fold Unicode keys."""

import os

import pytest

from taproom.plans import  feeds


def test_parsed_pages_are_not_broadcast(spark, data_root):
    plan = feeds.feed_record_churn(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    sent = [below for line, below in zip(lines, lines[1:]) if "BroadcastExchange" in line]
    assert "elements" in plan and not any("elements" in line for line in sent)
