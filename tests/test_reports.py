import re
from collections import ChainMap
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from reelmart.plans.billing import jobs as billing
from reelmart.plans.customers import baskets
from reelmart.plans.customers import jobs as customers
from reelmart.plans.revenue.jobs import refresh_rental_by_category, rental_by_category
from reelmart.plans.revenue.snapshot import CategorySnapshot
from reelmart.plans.sql_access.jobs import category_snapshot_lag, sql
from reelmart.plans.sql_access.publish import register_sql_objects
from reelmart.plans.statements import load_job_sql
from reelmart.plans.stock import jobs as stock
from reelmart.sources.inputs import read_tables
from reelmart.sources.versioned import NotPublishedError, VersionedFolder
from tests.compare import assert_matches_sql, assert_same_rows, get_query_plan, rows
from tests.data import table


@pytest.fixture
def shop(make_data):
    """Create a dataset with three copies of one film.

    Customer 1 returns two rentals 12 hours late. Customers 2 and 3 both have copy 2 checked out.
    """
    return make_data(
        lookup=table("kind name", ("category", "Heist")),
        film=table("rental_duration rental_rate", (3, "2.50")),
        film_link=table("kind", ("category",)),
        inventory=table("store_id", (1,), (1,), (2,)),
        customer_account=[{}] * 4,
        rental=table(
            "customer_id inventory_id rental_date return_date",
            (1, 1, "2022-03-01", "2022-03-04 12:00"),
            (1, 1, "2022-03-10", "2022-03-13 12:00"),
            (3, 2, "2022-03-02", None),
            (2, 2, "2022-03-01", None),
        ),
        payment=table(
            "amount payment_date", ("3.00", "2022-03-01"), ("1.00", "2022-03-31 23:59")
        ),
    )


def test_overdue_time_is_summed_before_truncating_to_days(spark, shop):
    balance_df = billing.customer_balance(spark, shop).select(
        "customer_id", "late_fees", "balance"
    )
    assert_same_rows(balance_df, [(1, 1, 2), (2, 0, 2.5), (3, 0, 2.5), (4, 0, 0)])
    assert billing.customer_balance(spark, shop, customer_id=2).count() == 1


@pytest.mark.parametrize(
    ("purchases", "amount", "rewarded"),
    [
        (1, Decimal("3.99"), 1),
        (2, Decimal("3.99"), 0),
        (1, Decimal(4), 0),
        (-1, Decimal(-1), 1),
    ],
)
def test_reward_thresholds_must_be_exceeded(spark, shop, purchases, amount, rewarded):
    report_df = billing.rewards_report(
        spark, shop, min_purchases=purchases, min_amount=amount
    )
    assert report_df.count() == rewarded


@pytest.mark.parametrize("threshold", ["min_purchases", "min_amount"])
def test_zero_reward_threshold_is_rejected(spark, shop, threshold):
    with pytest.raises(ValueError, match="must not be zero"):
        billing.rewards_report(spark, shop, **{threshold: 0})


def test_stock_can_be_filtered_by_film_and_store(spark, shop):
    assert rows(stock.film_in_stock(spark, shop, film_id=1, store_id=1)) == [(1, 1, 1)]
    assert rows(stock.film_in_stock(spark, shop, film_id=0)) == []
    assert rows(stock.film_not_in_stock(spark, shop, store_id=1)) == [(1, 1, 2)]
    assert rows(stock.film_not_in_stock(spark, shop, store_id=2)) == []


def test_snapshot_changes_only_on_successful_refresh(spark, shop, out_dir):
    def with_amounts(amount):
        return ChainMap(
            {"payment": tables["payment"].withColumn("amount", amount)}, tables
        )

    def read_snapshot():
        return rows(rental_by_category(spark, out_dir))

    tables = read_tables(spark, shop)
    snapshot = CategorySnapshot(VersionedFolder(spark, out_dir))
    with pytest.raises(NotPublishedError):
        read_snapshot()
    snapshot.refresh(tables)
    with pytest.raises(PySparkException, match="broken source"):
        snapshot.refresh(
            with_amounts(raise_error("broken source").cast("decimal(5,2)"))
        )
    assert read_snapshot() == [("Heist", 4)]
    snapshot.refresh(with_amounts(col("amount") * 2))
    assert read_snapshot() == [("Heist", 8)]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_customer_skew_handling_does_not_change_co_rented_film_pairs(
    spark, request, monkeypatch, folder
):
    monkeypatch.setattr(baskets, "CROWDED_CHECKOUT", 0)
    job = customers.films_rented_together
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), load_job_sql(job), data_dir)


def test_sql_functions_accept_keys_timestamps_and_thresholds(spark, empty_dir, shop):
    register_sql_objects(spark, read_tables(spark, empty_dir))
    register_sql_objects(spark, read_tables(spark, shop))
    expected_by_query = {
        "inventory_in_stock(1), inventory_in_stock(2)": [(True, False)],
        "inventory_in_stock(99)": [(True,)],
        "inventory_held_by_customer(1), inventory_held_by_customer(2)": [(None, 3)],
        "balance FROM customer_balance(TIMESTAMP '2022-03-01 00:00:00Z', 1)": [(-0.5,)],
        "balance FROM customer_balance(TIMESTAMP '2022-07-01 00:00:00Z', 4)": [(0,)],
        "* FROM film_in_stock(1, 2)": [(3,)],
        "* FROM film_not_in_stock(1, 1)": [(2,)],
        "customer_id FROM rewards_report(1, 3.99, DATE '2022-06-30')": [(1,)],
        "customer_id FROM rewards_report(1, 3.99, DATE '2022-07-01')": [],
        "* FROM sales_by_film_category": [("Heist", 4)],
    }
    for query, expected in expected_by_query.items():
        assert rows(spark.sql(f"SELECT {query}")) == expected, query
    for as_of in ("2022-06-15", "1999-01-01"):
        with pytest.raises(PySparkException, match="must not be zero"):
            spark.sql(f"SELECT * FROM rewards_report(0, 1, DATE '{as_of}')").collect()


def test_scalar_balance_function_accepts_columns_and_literals(spark, awkward_dir):
    expected_df = billing.balance_at_rental(spark, awkward_dir).select(
        "rental_id", "balance"
    )
    balance_expr = "get_customer_balance(customer_id, rental_date)"
    actual_df = read_tables(spark, awkward_dir)["rental"].selectExpr(
        "rental_id", balance_expr
    )
    assert_same_rows(actual_df, expected_df)
    format_call = "get_customer_balance({}, TIMESTAMP '2022-07-01 00:00:00Z')".format
    literal_df = spark.sql(f"SELECT {format_call(1)}, {format_call(-5)}")
    [(balance,)] = rows(
        billing.customer_balance(spark, awkward_dir, customer_id=1)[["balance"]]
    )
    assert rows(literal_df) == [(balance, 0)]
    assert not re.search("Cartesian|NestedLoop", get_query_plan(actual_df))
    slot_joins = re.findall(
        r"Join (.*), Inner.*\(slot#\w+ <", get_query_plan(actual_df)
    )
    assert slot_joins and all(
        "wanted_customer" in join_keys for join_keys in slot_joins
    )


def test_snapshot_view_updates_only_on_refresh(spark, make_data, out_dir):
    def make_payment_data(count: int) -> str:
        return make_data(
            lookup=[{"kind": "category"}],
            film_link=[{"kind": "category"}],
            **dict.fromkeys(["film", "inventory", "rental"], [{}]),
            payment=[{}] * count,
        )

    with pytest.raises(PySparkException, match="has not been refreshed"):
        sql(
            spark,
            make_payment_data(1),
            "SELECT count(*) FROM rental_by_category",
            out_dir,
        ).collect()
    for count in (1, 2):
        refresh_rental_by_category(
            spark.newSession(), make_payment_data(count), out_dir
        )
        assert rows(spark.sql("SELECT * FROM rental_by_category")) == [("x", count)]
    assert rows(category_snapshot_lag(spark, make_payment_data(5), out_dir)) == [
        ("x", 5, 2, 3)
    ]
