from bisect import bisect_left, bisect_right

import pytest

from reelmart.plans.estimates import jobs
from tests.compare import rows, run_sql
from tests.data import table


@pytest.fixture(params=["sf0.1", "awkward_dir", "empty_dir"])
def data_dir(request, data_root):
    if request.param.endswith("_dir"):
        return request.getfixturevalue(request.param)
    return str(data_root / request.param)


def test_approx_active_customers_is_close_to_exact_counts(spark, data_dir):
    query = """
        SELECT coalesce(store_id::VARCHAR, 'all'), coalesce(rented, 'all'),
               count(*), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(rental_date, '%Y-%m') AS rented FROM rental)
        JOIN inventory USING (inventory_id)
        GROUP BY CUBE (store_id, rented) HAVING count(*) > 0
    """
    exact = sorted(rows(run_sql(query, data_dir)))
    estimated = sorted(rows(jobs.approx_active_customers(spark, data_dir)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert estimate == pytest.approx(exact_count, rel=0.03, abs=1)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = """
        SELECT rental_duration, list((epoch_us(return_date) - epoch_us(rental_date)) // 1000000)
        FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
        WHERE return_date >= rental_date GROUP BY ALL
    """
    exact = {
        duration: sorted(times) for duration, times in rows(run_sql(query, data_dir))
    }
    estimated = rows(jobs.approx_rental_time_quantiles(spark, data_dir))
    assert {row[:2] for row in estimated} == {
        (days, len(times)) for days, times in exact.items()
    }
    for duration, count, *values in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(exact[duration], value) + 1
            max_rank = bisect_right(exact[duration], value)
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def check_popular_films(spark, data_dir, min_share):
    query = """
        SELECT film_id, count(*) FROM rental JOIN inventory USING (inventory_id) GROUP BY film_id
    """
    exact = dict(rows(run_sql(query, data_dir)))
    total_rentals = sum(exact.values())
    estimated = rows(jobs.approx_popular_films(spark, data_dir, min_share))
    popular = {
        film for film, count in exact.items() if count >= min_share * total_rentals
    }
    assert popular <= {row[0] for row in estimated}
    for film, estimate, total in estimated:
        assert total == total_rentals
        assert (
            abs(estimate - exact[film]) <= min_share / 2 * total_rentals <= exact[film]
        )


def test_all_popular_films_are_reported_with_bounded_error(spark, data_dir):
    check_popular_films(spark, data_dir, 0.002)


def test_film_at_exact_share_threshold_is_reported(spark, make_data):
    data = make_data(
        inventory=table("film_id", (1,), (2,), (3,)),
        rental=table("inventory_id", *zip([1] * 7 + [2] * 3 + [3] * 90 + [4])),
    )
    check_popular_films(spark, data, 0.07)
