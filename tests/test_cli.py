import re
from datetime import date
from decimal import Decimal

import pytest

from reelmart import cli
from tests.data import at


def parse_args(*args):
    return vars(cli.build_parser().parse_args(args))


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    return lambda *args: cli.main(args)


def test_options_are_parsed_as_job_parameter_types():
    options = parse_args(
        "rewards_report", "data", "--as-of", "2022-05-01", "--min-amount", "9.5"
    )
    assert (options["as_of"], options["min_amount"]) == (
        date(2022, 5, 1),
        Decimal("9.5"),
    )
    assert options["min_purchases"] == 7
    assert parse_args("overdue_rentals", "data", "--as-of", "2022-05-01")[
        "as_of"
    ] == at("2022-05-01")
    assert parse_args("film_search", "data", "--searches", "a b", "c")["searches"] == [
        "a b",
        "c",
    ]


def test_result_is_printed_or_saved(spark, run, make_data, out_dir, capsys):
    data_dir = make_data(inventory=[{"inventory_id": 4711}, {"film_id": 2}])
    run("film_in_stock", data_dir, "--film-id", "1")
    assert "4711" in capsys.readouterr().out
    run("--save", out_dir, "film_in_stock", data_dir)
    assert spark.read.parquet(out_dir).count() == 2


def test_sql_command_can_query_registered_functions(run, make_data, capsys):
    run(
        "sql",
        make_data(inventory=[{"inventory_id": 4711}]),
        "SELECT * FROM film_in_stock(1, 1)",
    )
    assert "4711" in capsys.readouterr().out


def test_republishing_replaces_table(run, make_data, out_dir, capsys):
    for _ in range(2):
        run("--show", "0", "fact_rental", make_data(rental=[{}]), "--out-dir", out_dir)
    run("list_folders", out_dir)
    table_versions = re.findall(
        r"(\w+)\| *\S+/fact_rental/(v\d)", capsys.readouterr().out
    )
    assert table_versions == [("fact_rental", "v2"), ("NULL", "v1")]
