"""Physical plans: row work stays in the JVM (no Python UDF nodes), filters
and column pruning reach the Parquet scan, deduplication limits each group
before its shuffle."""

import pytest

from conftest import SF
from tabfit.functions.columns import complete_rows
from tabfit.operators.prepare import first_delivery
from tabfit.plans import housing, passengers, sparse, wholesale
from tabfit.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    passengers.drop_nulls, passengers.record_view, passengers.train_test_split_keyed,
    sparse.vector_build, wholesale.spend_mix_l1, housing.drop_rename,
])
def test_row_jobs_run_without_python(spark, job):
    text = plan(job(spark, SF))
    assert not any(node in text for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark):
    cols = housing.FEATURES + ["price"]
    df = read_table(spark, SF, "housing_areas").where(complete_rows(cols, cols)).select("area_id", *cols)
    text = plan(df)
    assert "PushedFilters: [IsNotNull(avg_area_income)" in text
    assert "address" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_first_delivery_limits_groups_before_the_shuffle(spark):
    text = plan(first_delivery(read_table(spark, SF, "ad_visits")))
    shuffle = text.index("Exchange hashpartitioning(visit_id")
    assert "WindowGroupLimit" in text[shuffle:]
