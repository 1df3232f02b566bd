"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, to_date, when, xxhash64

from reelmart.operators.joins import join_skewed
from reelmart.plans.billing import jobs as billing
from reelmart.plans.revenue import jobs as revenue
from reelmart.plans.revenue.sales import aggregate_sales_by
from reelmart.plans.stock import jobs as stock
from reelmart.plans.warehouse.dimensions import dim_inventory, dim_staff
from reelmart.sources.inputs import read_tables
from tests.compare import get_query_plan
from tests.conftest import session_settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def test_rewards_report_pushes_down_month_filter(spark, sample_dir):
    plan = get_query_plan(billing.rewards_report(spark, sample_dir))
    assert "GreaterThanOrEqual(payment_date" in plan and "LessThan(payment_date" in plan


def test_customer_balance_pushes_down_customer_filter_to_every_scan(spark, sample_dir):
    plan = get_query_plan(billing.customer_balance(spark, sample_dir, customer_id=7))
    assert plan.count("EqualTo(customer_id,7)") == 3


def test_inventory_in_stock_pushes_down_open_rental_filter_and_prunes_columns(
    spark, sample_dir
):
    plan = get_query_plan(stock.inventory_in_stock(spark, sample_dir))
    assert "IsNull(return_date)" in plan
    assert "struct<inventory_id:bigint,return_date:timestamp>" in plan


def test_dim_staff_does_not_scan_credential_columns(spark, sample_dir):
    plan = get_query_plan(dim_staff(read_tables(spark, sample_dir)))
    assert not any(column in plan for column in ("username", "password", "picture"))


def test_dim_inventory_avoids_shuffle_on_low_cardinality_store_id(spark, sample_dir):
    assert "hashpartitioning(store_id" not in get_query_plan(
        dim_inventory(read_tables(spark, sample_dir))
    )


@pytest.mark.parametrize("by_day", [False, True])
def test_payments_are_shuffled_only_for_their_two_joins(
    spark, sample_dir, as_if_large, by_day
):
    keys = {"day": to_date("payment_date")} if by_day else {}
    plan = get_query_plan(
        aggregate_sales_by(read_tables(spark, sample_dir), "store_id", **keys)
    )
    shuffle_keys = sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan))
    assert shuffle_keys == ["inventory_id"] * 2 + ["rental_id"] * 2 + ["store_id"]


def test_top_films_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        revenue.top_films_per_category(spark, sample_dir)
    )


def test_join_skewed_splits_hot_key_when_joining_to_own_aggregate(spark, as_if_large):
    key = when(col("id") < 90_000, 0).otherwise(col("id"))
    skewed_df = spark.range(100_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id")
    )
    joined = join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, small_partition_conf):
        assert len(joined.collect()) == 100_000
    assert "skew=true" in get_query_plan(joined)
