"""Boundary-value tests for reports, using small inputs and hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from reelmart.plans.billing import jobs as billing
from reelmart.plans.catalogue import jobs as catalogue
from reelmart.plans.deliveries import jobs as deliveries
from reelmart.plans.revenue import jobs as revenue
from reelmart.plans.stock import jobs as stock
from tests.compare import assert_same_rows, rows
from tests.data import at, table

TICK = timedelta(microseconds=1)


@pytest.fixture
def films(make_data):
    """Categories 1 and 2 share a name, as do actors 1 and 2. ID 99 is an orphaned foreign key."""
    actors_by_film = {1: [1, 2, 3, 99], 2: [1], 3: [1], 4: [1, 4], 5: [99], 99: [5]}
    categories_by_film = {1: [1, 2], 2: [3, 99], 3: [3], 4: [99], 5: [3], 99: [3]}
    return make_data(
        lookup=table(
            "kind name",
            *[("category", name) for name in ("Heist", "Heist", "Frontier")],
        ),
        film=table("title", ("b",), ("A",), ("A",), ("No category",), ("No cast",)),
        actor=table(
            "first_name last_name",
            *[("ANN", "LEE-SMITH")] * 2,
            ("émile", "O'X"),
            *[("B", "C")] * 2,
        ),
        film_link=[
            {"film_id": film_id, "kind": kind, "linked_id": linked_id}
            for kind, links in (
                ("actor", actors_by_film),
                ("category", categories_by_film),
            )
            for film_id, linked_ids in links.items()
            for linked_id in linked_ids
        ],
    )


def test_actor_info_keeps_duplicate_titles_but_deduplicates_entries(spark, films):
    assert_same_rows(
        catalogue.actor_info(spark, films).select("actor_id", "film_info"),
        [
            (1, "Frontier: A, A, Heist: b"),
            (2, "Heist: b"),
            (3, "Heist: b"),
            (4, None),
            (5, None),
        ],
    )


@pytest.mark.parametrize(
    ("job", "ann", "emile"),
    [
        (catalogue.film_list, "ANN LEE-SMITH", "émile O'X"),
        (catalogue.film_list_formatted, "AnnLee-smith", "ÉmileO'x"),
    ],
)
def test_film_lists_repeat_actors_for_duplicate_category_names(
    spark, films, job, ann, emile
):
    assert_same_rows(
        job(spark, films),
        [
            (1, "b", None, "Heist", 1, None, None, ", ".join([ann] * 4 + [emile] * 2)),
            *[
                (film_id, "A", None, "Frontier", 1, None, None, ann)
                for film_id in (2, 3)
            ],
        ],
    )


def test_sales_by_store_uses_inventory_store_and_requires_location_and_manager(
    spark, make_data
):
    stores = [(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 99, 1), (5, 1, 3)]
    data_dir = make_data(
        lookup=[
            *table("lookup_id kind name", (1, "country", "B"), (2, "country", "A")),
            *table(
                "lookup_id kind name country_id",
                *[(n, "city", f"C{n}", n) for n in (1, 2, 3)],
            ),
            *table(
                "lookup_id manager_staff_id address_id kind",
                *[(*s, "store") for s in stores],
            ),
        ],
        address=table("city_id", (1,), (2,), (3,)),
        staff=table("first_name last_name store_id", ("Ann", "Lee", 4)),
        inventory=table("store_id", *zip(range(1, 7))),
        rental=table("inventory_id", *zip(range(1, 8))),
        payment=table(
            "payment_id rental_id amount",
            *[(n, n, "2.00") for n in range(1, 9)],
            *[(9, 3, "-0.25")] * 2,
        ),
    )
    expected = [("C2,A", "Ann Lee", Decimal("1.50")), *[("C1,B", "Ann Lee", 2)] * 2]
    assert rows(revenue.sales_by_store(spark, data_dir)) == expected


def test_monthly_statements_treat_month_start_as_inclusive(spark, make_data):
    february = at("2022-02-01")
    data_dir = make_data(
        customer_account=[{}, {}],
        film=[{"rental_rate": "2.00"}],
        inventory=[{}],
        rental=table(
            "inventory_id rental_date return_date",
            (1, "2021-12-30", "2021-12-31 12:00"),
            (1, february, "2022-02-02 12:00"),
            (1, february - TICK, None),
            (99, february, None),
            (1, "2022-08-01", None),
        ),
        payment=table(
            "payment_date amount", (february - TICK, "5.00"), (february, "-1.00")
        ),
    )
    actual = sorted(rows(billing.monthly_statements(spark, data_dir)))
    assert actual[:2] == [
        (1, date(2022, 1, 31), 2, 2, 5, -1),
        (1, date(2022, 2, 28), -1, 3, -1, 3),
    ]
    assert [row[2:] for row in actual[2:]] == [(3, 0, 0, 3)] * 5 + [(0, 0, 0, 0)] * 7


def test_aging_buckets_are_inclusive_and_payments_apply_to_oldest_charges_first(
    spark, make_data
):
    as_of = at("2022-08-01")
    dates = [as_of - timedelta(days=age) for age in (200, 91, 31, 0)]
    data_dir = make_data(
        film=[{"rental_rate": "4.00"}],
        inventory=[{}],
        rental=table(
            "customer_id rental_date",
            *[(1, day) for day in dates + [day + TICK for day in dates[1:]]],
            *[(customer_id, as_of) for customer_id in (2, 3)],
        ),
        payment=table(
            "customer_id payment_date amount",
            (1, as_of, "5.00"),
            (1, as_of + TICK, "99.00"),
            (2, as_of, "-9.00"),
            (3, as_of, "4.00"),
        ),
    )
    expected = [(1, 8, 8, 3, dates[1]), (2, 4, 0, 0, as_of)]
    assert_same_rows(billing.receivables_aging(spark, data_dir), expected)


def test_rental_settlement_assigns_first_matching_status(spark, make_data):
    due_at = at("2022-01-03")
    paid_at = at("2022-01-01")
    data_dir = make_data(
        film=table("rental_rate", ("2.00",), ("0.00",)),
        inventory=table("film_id", (1,), (2,), (99,)),
        rental=table(
            "inventory_id return_date",
            *[
                (1, due_at - TICK),
                (1, due_at),
                (1, None),
                (2, None),
                (3, None),
                (1, None),
                (1, None),
            ],
        ),
        payment=table(
            "rental_id amount",
            *[(n, "2.00") for n in (1, 2, 5, 6, 7, 7, 99)],
            (6, "-2.00"),
        ),
    )
    assert_same_rows(
        billing.rental_settlement(spark, data_dir),
        [
            (1, 2, 1, 2, paid_at, "settled"),
            (2, 3, 1, 2, paid_at, "underpaid"),
            (3, 2, 0, 0, None, "unpaid"),
            (4, 0, 0, 0, None, "settled"),
            (5, None, 1, 2, paid_at, "unpriced"),
            (6, 2, 2, 0, paid_at, "underpaid"),
            (7, 2, 2, 4, paid_at, "overpaid"),
        ],
    )


def test_balance_at_rental_includes_transactions_with_same_timestamp(spark, make_data):
    january = at("2022-01-01")
    february = at("2022-02-01")
    data_dir = make_data(
        film=[{"rental_rate": "2.00"}],
        inventory=[{}],
        rental=table(
            "customer_id inventory_id rental_date return_date",
            (1, 1, january, "2022-01-02 12:00"),
            (1, 1, february, "2022-02-02 12:00"),
            (1, 99, february, None),
            (2, 99, february, None),
        ),
        payment=table(
            "payment_date amount", (february, "0.50"), (february + TICK, "9.00")
        ),
    )
    balances_df = billing.balance_at_rental(spark, data_dir).select(
        "rental_id", "balance"
    )
    assert_same_rows(
        balances_df, [(1, 2), (2, Decimal("4.5")), (3, Decimal("4.5")), (4, 0)]
    )


def test_revenue_cube_distinguishes_null_dimensions_from_subtotals(spark, make_data):
    data_dir = make_data(
        lookup=table(
            "lookup_id kind name country_id",
            (1, "country", "NA", 1),
            (1, "city", "", 1),
        ),
        address=[{}],
        customer_account=[{}],
        film=[{"rating": "G"}],
        inventory=[{"store_id": 7}],
        rental=[{"customer_id": 99}],
        payment=table("customer_id rental_id amount", (1, 1, "1.00"), (1, 99, "2.00")),
    )
    expected = [("none", None, None, None, 2, 3), ("country", "NA", None, None, 2, 3)]
    for prefix, country in (("", None), ("country,", "NA")):
        for dimension, store_id, rating in (
            ("store_id", 7, None),
            ("rating", None, "G"),
        ):
            expected += [(prefix + dimension, country, store_id, rating, 1, 1)]
            expected += [(prefix + dimension, country, None, None, 1, 2)]
        expected += [(f"{prefix}store_id,rating", country, 7, "G", 1, 1)]
        expected += [(f"{prefix}store_id,rating", country, None, None, 1, 2)]
    assert_same_rows(revenue.revenue_cube(spark, data_dir), expected)


def test_payback_date_is_first_day_closing_cumulative_revenue_covers_cost(
    spark, make_data
):
    payments = [(1, "6.00"), (1, "-0.01"), (2, "0.01"), (3, "-5.00")]
    data_dir = make_data(
        film=[{"replacement_cost": "3.00"}] * 3,
        inventory=table("film_id", (1,), (1,), (2,)),
        rental=[{}],
        payment=table(
            "payment_date amount",
            *[(f"2022-01-0{day}", amount) for day, amount in payments],
        ),
    )
    assert_same_rows(
        revenue.film_payback(spark, data_dir),
        [
            (1, 2, 1, 6, 1, date(2022, 1, 2)),
            (2, 1, 1, 3, 0, None),
            (3, 0, 0, 0, 0, None),
        ],
    )


def test_stock_snapshot_treats_rental_period_as_half_open_interval(spark, make_data):
    data_dir = make_data(
        inventory=[{}] * 3,
        rental=table(
            "inventory_id rental_date return_date",
            (1, "2022-01-02", "2022-01-04"),
            (1, "2022-01-03", at("2022-01-03") + TICK),
            (2, at("2022-07-30") + TICK, None),
            (3, "2022-03-05", "2022-03-01"),
            (99, "2021-01-01", None),
        ),
    )
    snapshot_df = stock.daily_stock_snapshot(spark, data_dir)
    assert snapshot_df.count() == 212
    rented_dates = [date(2022, 1, 2), date(2022, 1, 3), date(2022, 7, 31)]
    assert_same_rows(
        snapshot_df.filter(col("copies_out") != 0),
        [(1, day, 3, 1, 2) for day in rented_dates],
    )


def test_reports_first_violated_rule_for_each_invalid_film_field(spark, make_data):
    def make_line(title="T", year="1901", days="32767", rate="99.99", rating="NC-17"):
        fields = ["1", title, r"\N", year, "1", r"\N", days, rate, r"\N", "1", rating]
        return "film.csv", "\t".join([*fields, "2022-01-01 00:00:00+00", "{}", ""])

    # All but the first two lines are intentionally invalid.
    lines = [
        make_line(),
        make_line(year="2155", rating=r"\N"),
        make_line(title=r"\N", year="1900", days="32768", rating="g"),
        make_line(year="2156", rate="100", rating=""),
        make_line(year="99999999999", rate="1.234"),
        ("film.csv", "1\tcut"),
    ]
    data_dir = make_data(extract_line=table("file_name line", *lines))
    assert_same_rows(
        deliveries.check_column_rules(spark, data_dir),
        [
            (3, "title", "not_null", r"\N"),
            (3, "release_year", "year_range", "1900"),
            (3, "rental_duration", "width", "32768"),
            (3, "rating", "rating_list", "g"),
            (4, "release_year", "year_range", "2156"),
            (4, "rental_rate", "width", "100"),
            (4, "rating", "rating_list", ""),
            (5, "release_year", "width", "99999999999"),
            (5, "rental_rate", "type", "1.234"),
        ],
    )
