"""Skew tests: one key holds nearly all rows, so a self-join would yield hundreds of millions."""

import random
from datetime import timedelta
from itertools import combinations

import pytest

from reelmart.operators import memberships
from reelmart.plans.billing.jobs import duplicate_charges
from reelmart.plans.catalogue.jobs import actor_influence, actor_separation
from reelmart.plans.customers import baskets
from reelmart.plans.customers.jobs import (
    films_rented_together,
    link_duplicate_customers,
)
from reelmart.plans.stock.jobs import overlapping_rentals
from tests.compare import assert_same_rows
from tests.data import at, create_df, table

ROW_COUNT = 30_000
IDS = range(1, ROW_COUNT + 1)


def test_overlapping_rentals_handles_skewed_inventory_id(spark, make_data):
    start, duration = at("2022-01-01"), ROW_COUNT // 2
    rentals = [
        (start + timedelta(seconds=n), start + timedelta(seconds=n + duration))
        for n in IDS
    ]
    result = overlapping_rentals(
        spark, make_data(rental=table("rental_date return_date", *rentals))
    )
    expected = [(n, 1, min(n, duration) - 1, max(1, n - duration + 1)) for n in IDS[1:]]
    assert_same_rows(result, expected)


def test_duplicate_charges_handles_skewed_rental_with_identical_timestamps(
    spark, make_data
):
    payments = table("payment_id", *zip([*IDS, *[2] * ROW_COUNT]))
    result = duplicate_charges(spark, make_data(payment=payments))
    assert_same_rows(
        result.select("payment_id", "previous_payment_id"), zip(IDS[1:], IDS)
    )


def test_films_rented_together_handles_basket_with_entire_catalogue(spark, make_data):
    data = make_data(
        inventory=table("film_id", *zip(IDS)),
        rental=table(
            "customer_id inventory_id", *[(1, n) for n in IDS], (2, 5), (2, 9)
        ),
    )
    assert_same_rows(films_rented_together(spark, data), [(5, 9, 2, 2, 2, 1.0)])


def test_large_baskets_generate_only_pairs_that_customers_could_share(
    spark, make_data, monkeypatch
):
    checkouts = {
        1: range(3000),
        2: range(2990, 5000),
        3: range(4995, 6000),
        4: [7, 8, 4000, 4001],
    }
    single_rentals = [
        (5, film, at("2022-02-01") + timedelta(hours=film)) for film in range(6000)
    ]
    basket_rentals = [
        (customer, film, "2022-01-01")
        for customer, films in checkouts.items()
        for film in films
    ]
    data = make_data(
        inventory=table("inventory_id film_id", *zip(range(6000), range(6000))),
        rental=table(
            "customer_id inventory_id rental_date", *basket_rentals, *single_rentals
        ),
    )
    pair_dfs = []
    original_listed_pairs = baskets.listed_pairs

    def spy_listed_pairs(*args):
        pair_dfs.append(original_listed_pairs(*args))
        return pair_dfs[-1]

    monkeypatch.setattr(baskets, "listed_pairs", spy_listed_pairs)
    shared = [
        set(left) & set(right) for left, right in combinations(checkouts.values(), 2)
    ]
    expected = [
        (*pair, 2, 3, 3) for films in shared for pair in combinations(sorted(films), 2)
    ]
    assert_same_rows(films_rented_together(spark, data).drop("affinity"), expected)
    assert sum(pairs.count() for pairs in pair_dfs) == 6 + 45 + 10


def test_neighbour_counts_handles_many_large_overlapping_casts(spark, monkeypatch):
    rng = random.Random(1)
    actors = [n * 10**9 for n in range(2000)]
    casts = [set(rng.sample(actors[:1900], size)) for size in [400] * 16]
    casts += [set(rng.sample(actors, 4)) for _ in range(500)]
    links = [(actor, film) for film, cast in enumerate(casts) for actor in cast]
    bitmap_dfs = []
    original_circle_bitmaps = memberships.circle_bitmaps

    def spy_circle_bitmaps(df):
        bitmap_dfs.append(original_circle_bitmaps(df))
        return bitmap_dfs[-1]

    monkeypatch.setattr(memberships, "circle_bitmaps", spy_circle_bitmaps)
    links_df = memberships.with_group_size(
        create_df(spark, "member long, group long", links)
    )
    co_stars = {
        actor: set().union(*(cast for cast in casts if actor in cast))
        for actor in actors
    }
    expected = [
        (actor, len(others) - 1) for actor, others in co_stars.items() if others
    ]
    assert_same_rows(memberships.neighbour_counts(links_df), expected)
    assert bitmap_dfs[0].count() <= 16 * 400


def test_actor_graph_jobs_handle_film_with_all_actors(spark, make_data):
    data = make_data(
        actor=[{} for _ in IDS],
        film_link=table("film_id kind linked_id", *[(1, "actor", n) for n in IDS]),
    )
    expected = [(1, 0, None), *[(n, 1, 1) for n in IDS[1:]]]
    assert_same_rows(actor_separation(spark, data), expected)
    pagerank = actor_influence(spark, data, iterations=2)
    assert_same_rows(pagerank, [(n, ROW_COUNT - 1, 1 / ROW_COUNT) for n in IDS])


@pytest.mark.usefixtures("as_if_large")
def test_link_duplicate_customers_handles_email_shared_by_all_accounts(
    spark, make_data
):
    # The email address is fictitious.
    data = make_data(customer_account=[{"email": "none@example.com"}] * ROW_COUNT)
    assert_same_rows(
        link_duplicate_customers(spark, data), [(n, 1, ROW_COUNT) for n in IDS]
    )
