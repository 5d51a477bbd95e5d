"""Visits that land in many files at once."""

import datetime as dt

import pytest

from tabfit.sources.tables import SCHEMAS
from tabfit.streaming.segments import current_segments, summarise_visit_stream

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
VISITS = 40


@pytest.fixture
def landing(spark, tmp_path):
    """Made-up visits, each delivered twice; the files with the later copies land first."""
    def land(part, hours):
        rows = [(i, 1, 30.0 + i, 20 + i % 30, 5e4 + i, 100.0 + i % 7, "a", "b", 0, START, START + dt.timedelta(hours=hours, seconds=i), None, i % 2)
                for i in range(VISITS)]
        spark.createDataFrame(rows, SCHEMAS["ad_visits"]).repartition(3).write.parquet(f"{tmp_path}/landing/{part}")
    land("0", 5)
    land("1", 0)
    return f"{tmp_path}/landing/*"


def test_segments_of_files_that_land_together(spark, landing, tmp_path):
    batches = []
    summarise_visit_stream(spark, landing, f"{tmp_path}/visits", f"{tmp_path}/summary", f"{tmp_path}/checkpoint", after_write=batches.append)
    assert batches == [0]
    sizes = {r.cluster: r["size"] for r in current_segments(spark, f"{tmp_path}/summary").collect()}
    assert sum(sizes.values()) == VISITS
