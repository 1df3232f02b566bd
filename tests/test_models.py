from collections import ChainMap, Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, greatest, when

from reelmart.plans.models import (
    categories,
    demand,
    jobs,
    late_returns,
    recommendations,
)
from reelmart.sources.inputs import read_tables
from tests.compare import assert_same_rows, rows, run_sql
from tests.data import at, table

MODEL_JOBS = [
    jobs.predict_late_returns,
    jobs.recommend_films,
    jobs.segment_customers,
    jobs.forecast_store_demand,
    jobs.suggest_film_category,
]


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def films_by_customer(data_dir, comparison_op):
    query = f"""
        SELECT customer_id, list(film_id)
        FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
        SEMI JOIN customer_account USING (customer_id)
        WHERE rental_date {comparison_op} '2022-07-01' GROUP BY ALL
    """
    return {customer: set(films) for customer, films in rows(run_sql(query, data_dir))}


def get_validated_recommendations(spark, data_dir):
    """Return each customer's recommended films after asserting completeness and rank order."""
    history = films_by_customer(data_dir, "<")
    catalogue = set().union(*history.values())
    rankings = defaultdict(list)
    for customer, rank, film, score in sorted(
        rows(jobs.recommend_films(spark, data_dir))
    ):
        rankings[customer].append((-score, film))
        assert (
            rank == len(rankings[customer])
            and film in catalogue
            and film not in history[customer]
        )
    for customer, seen in history.items():
        assert rankings[customer] == sorted(rankings[customer])
        assert len({film for _, film in rankings[customer]}) == min(
            10, len(catalogue) - len(seen)
        )
    return {
        customer: {film for _, film in ranked} for customer, ranked in rankings.items()
    }


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert rows(job(spark, empty_dir)) == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_late_return_model_meets_auc_and_calibration_thresholds(
    spark, data_root, scale
):
    scored = jobs.predict_late_returns(spark, str(data_root / scale)).dropna(
        subset="is_late"
    )
    _, is_late, probability = map(np.array, zip(*rows(scored)))
    ranks = pd.Series(probability).rank().to_numpy()
    auc = (ranks[is_late].mean() - (is_late.sum() + 1) / 2) / (~is_late).sum()
    assert auc >= 0.68
    assert probability.mean() == pytest.approx(is_late.mean(), abs=0.08)


def test_late_return_model_does_not_leak_post_cutoff_data(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir)
    cutoff = at("2022-06-01")
    known_return = when(
        greatest("rental_date", "return_date") < cutoff, col("return_date")
    )
    masked = ChainMap(
        {"rental": tables["rental"].withColumn("return_date", known_return)}, tables
    )
    scores = [
        late_returns.predict_late_returns(t, cutoff).drop("is_late")
        for t in (tables, masked)
    ]
    assert_same_rows(*scores)
    assert all(0 < probability < 1 for _, probability in rows(scores[0]))


def test_every_post_cutoff_rental_is_scored_with_its_true_label(spark, awkward_dir):
    query = """
        SELECT rental_id, return_date > rental_date + to_days(rental_duration)
        FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
        WHERE rental_date >= '2022-06-01'
    """
    labels = jobs.predict_late_returns(spark, awkward_dir).drop("late_probability")
    assert_same_rows(labels, rows(run_sql(query, awkward_dir)))


def test_rental_is_scored_without_training_data(spark, make_data):
    data = make_data(film=[{}], inventory=[{}], rental=[{"rental_date": "2022-06-01"}])
    assert rows(jobs.predict_late_returns(spark, data)) == [(1, None, 0.5)]


@pytest.mark.parametrize(("scale", "least_gain"), [("sf0.01", 0.85), ("sf0.1", 1.2)])
def test_recommendation_hit_rate_against_popularity_baseline(
    spark, data_root, scale, least_gain
):
    data_dir = str(data_root / scale)
    history = films_by_customer(data_dir, "<")
    holdout = films_by_customer(data_dir, ">=")
    popular = Counter(film for seen in history.values() for film in seen).most_common()
    hits = baseline_hits = 0
    for customer, films in get_validated_recommendations(spark, data_dir).items():
        best_sellers = islice(
            (film for film, _ in popular if film not in history[customer]), 10
        )
        hits += bool(films & holdout.get(customer, set()))
        baseline_hits += bool(set(best_sellers) & holdout.get(customer, set()))
    assert hits >= least_gain * baseline_hits


def test_recommendations_fill_top_k_unless_catalogue_is_exhausted(
    spark, awkward_dir, as_if_large
):
    assert get_validated_recommendations(spark, awkward_dir)


def test_customers_with_disjoint_histories_get_recommendations(spark, make_data):
    ids = range(1, 41)
    data = make_data(
        customer_account=[{} for _ in ids],
        film=[{} for _ in ids],
        inventory=table("film_id", *zip(ids)),
        rental=table("customer_id inventory_id", *zip(ids, ids)),
    )
    assert get_validated_recommendations(spark, data).keys() == set(ids)


def test_recommendations_ignore_post_cutoff_rentals(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir)
    cutoff = at("2022-07-01")
    filtered = ChainMap(
        {"rental": tables["rental"].where(col("rental_date") < cutoff)}, tables
    )
    assert_same_rows(
        *[recommendations.recommend_films(t, cutoff, 10) for t in (tables, filtered)]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_converged(spark, data_root, scale):
    _, recency, frequency, monetary, segment = np.array(
        rows(jobs.segment_customers(spark, str(data_root / scale))), dtype=float
    ).T
    points = np.column_stack([recency, np.log1p(frequency), np.log1p(monetary.clip(0))])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segment) == set(range(5))
    centroids = np.array(
        [points[segment == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment).mean() >= 0.97
    assert ((points - centroids[segment.astype(int)]) ** 2).sum() <= 0.35 * (
        points**2
    ).sum()


def test_segment_rfm_metrics_are_exact(spark, awkward_dir):
    query = """
        SELECT customer_id, (SELECT max(rental_date) FROM rental)::DATE - max(rental_date)::DATE,
               count(*),
               (SELECT coalesce(sum(amount), 0) FROM payment WHERE customer_id = r.customer_id)
        FROM rental r SEMI JOIN customer_account USING (customer_id) GROUP BY customer_id
    """
    metrics = jobs.segment_customers(spark, awkward_dir).drop("segment")
    assert_same_rows(metrics, rows(run_sql(query, awkward_dir)))


def test_identical_customers_share_one_segment(spark, make_data):
    data = make_data(customer_account=[{}, {}], rental=table("customer_id", (1,), (2,)))
    assert_same_rows(
        jobs.segment_customers(spark, data), [(1, 0, 1, 0, 0), (2, 0, 1, 0, 0)]
    )


@pytest.mark.parametrize(("scale", "greatest_ratio"), [("sf0.01", 1), ("sf0.1", 0.75)])
def test_forecast_beats_trailing_mean_baseline(spark, data_root, scale, greatest_ratio):
    data_dir = str(data_root / scale)
    query = "SELECT store_id, rental_date::DATE FROM rental JOIN inventory USING (inventory_id)"
    rentals = Counter(rows(run_sql(query, data_dir)))
    recent_days = [date(2022, 7, 3) - timedelta(days=lag) for lag in range(28)]
    error = baseline_error = 0
    for store, day, actual, forecast in rows(
        jobs.forecast_store_demand(spark, data_dir)
    ):
        assert actual == rentals[store, day] and forecast >= 0
        error += abs(forecast - actual)
        baseline_error += abs(
            sum(rentals[store, past_day] for past_day in recent_days) / 28 - actual
        )
    assert 0 < error <= greatest_ratio * baseline_error


def test_forecast_extrapolates_trend_and_ignores_actuals_in_horizon(spark, make_data):
    mondays = [at("2022-04-25") + timedelta(weeks=week) for week in range(10)]
    rental_dates = [
        day for week, day in enumerate(mondays, start=1) for _ in range(week)
    ]
    data = make_data(
        lookup=[{"kind": "store"}] * 2,
        inventory=[{}],
        rental=table("rental_date", *zip(rental_dates + [at("2022-07-05")] * 50)),
    )
    forecast = demand.forecast_store_demand(
        read_tables(spark, data), date(2022, 7, 4), days=2
    )
    assert_same_rows(
        forecast.drop("fdate"), [(1, 0, 11.0), (1, 50, 0.0), (2, 0, 0.0), (2, 0, 0.0)]
    )


@pytest.mark.parametrize(("loans", "monday"), [([], 0.0), (["2022-06-27"], 1.0)])
def test_forecast_handles_history_too_short_to_fit_trend(
    spark, make_data, loans, monday
):
    rentals = table("rental_date", *zip(loans))
    data = make_data(lookup=[{"kind": "store"}], inventory=[{}], rental=rentals)
    forecast = jobs.forecast_store_demand(spark, data, days=2).select("forecast")
    assert_same_rows(forecast, [(monday,), (0.0,)])


def test_rentals_of_any_age_contribute_to_forecast(spark, make_data):
    mondays = [at("2022-06-27") - timedelta(weeks=week) for week in range(53)]
    data = make_data(
        lookup=[{"kind": "store"}] * 2,
        inventory=table("store_id", (1,), (2,)),
        rental=table("inventory_id rental_date", *zip([1] * 52 + [2], mondays)),
    )
    forecast = dict(
        rows(jobs.forecast_store_demand(spark, data, days=1)["store_id", "forecast"])
    )
    assert forecast[2] == pytest.approx(
        2**-4 / sum(2 ** (-week / 13) for week in range(53))
    )


def test_rare_term_determines_category_in_large_vocabulary(spark, make_data):
    filler = " ".join(f"w{i}" for i in range(70_000))
    data = make_data(
        lookup=table("kind name", ("category", "A"), ("category", "B")),
        film=table("title description", *[("vault", filler), ("ghost", filler)] * 2),
        film_link=table(
            "film_id kind linked_id", (1, "category", 1), (2, "category", 2)
        ),
    )
    predictions = jobs.suggest_film_category(spark, data).drop("role")
    assert_same_rows(predictions, enumerate("ABAB", start=1))


def test_category_suggestions_meet_holdout_accuracy_threshold(spark, large_dir):
    query = """
        SELECT film_id, list(name) FROM film_link l JOIN lookup c ON c.lookup_id = l.linked_id
        WHERE l.kind = 'category' AND c.kind = 'category' GROUP BY ALL
    """
    labels = dict(rows(run_sql(query, large_dir)))
    is_correct = []
    for film, split, prediction in rows(jobs.suggest_film_category(spark, large_dir)):
        assert split == (
            "unlabelled" if film not in labels else "train" if film % 5 else "test"
        )
        assert prediction is not None
        if split == "test":
            is_correct.append(prediction in labels[film])
    assert np.mean(is_correct) >= 0.75


@pytest.mark.parametrize(
    ("title", "labelled", "expected"),
    [("Vault", [1, 2, 3, 5], "Seen"), ("", [1, 5], "Seen"), ("Vault", [5], None)],
)
def test_only_training_set_labels_are_suggested(
    spark, make_data, title, labelled, expected
):
    data = make_data(
        lookup=table(
            "lookup_id kind name", (1, "category", "Seen"), (5, "category", "Held out")
        ),
        film=[{"title": title}] * 5,
        film_link=[
            {"film_id": film, "kind": "category", "linked_id": 5 if film == 5 else 1}
            for film in labelled
        ],
    )
    predictions = categories.suggest_categories(read_tables(spark, data))
    assert [row[2] for row in rows(predictions)] == [expected] * 5
