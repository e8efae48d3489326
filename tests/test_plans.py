"""Physical plans: shuffles, pushdown, pruning and no Python on hot paths."""

import os

from recordflow.jobs import cleaning, profiles, prompts
from recordflow.operators.clean import clean_customers
from recordflow.operators.versions import latest_by_id
from recordflow.sources.tables import read_named


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_one_exchange_and_no_python(spark, root):
    p = plan(clean_customers(read_named(spark, root, "user_records")))
    assert p.count("Exchange") == 1
    assert "Python" not in p and "MapInPandas" not in p


def test_latest_version_aggregates_partially_before_the_shuffle(spark, root):
    p = plan(latest_by_id(read_named(spark, root, "user_records")))
    assert "partial_min_by" in p
    assert p.count("Exchange") == 1


def test_null_filter_reaches_the_scan(spark, root):
    p = plan(cleaning.drop_null_ids(spark, root))
    assert "PushedFilters: [IsNotNull(id)]" in p


def test_contact_projection_reads_five_columns(spark, root):
    p = plan(prompts.project_contact_columns(spark, root))
    assert "ReadSchema: struct<id:bigint,name:string,email:string,phone:string,website:string>" in p


def test_first_rows_is_a_top_k(spark, root):
    p = plan(prompts.first_rows_by_id(spark, root))
    assert "TakeOrderedAndProject" in p


def test_scan_reads_table_path(spark, root):
    df = read_named(spark, root, "runs")
    assert df.inputFiles()[0].endswith(os.path.join("runs.parquet")) or "runs.parquet" in df.inputFiles()[0]


def test_counts_per_city_shuffle_no_other_columns(spark, small_root):
    plan = profiles.users_per_city(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    first = next(line for line in reversed(plan.splitlines()) if "min_by" in line)
    assert "city" in first and "username" not in first and "phone" not in first
