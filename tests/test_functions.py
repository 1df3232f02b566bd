from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmart.functions import dates, numbers, text
from tests.compare import rows
from tests.data import create_df


def evaluate(spark, function, data_type, values):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in rows(df.select(function(col("value"))))]


@pytest.mark.parametrize(
    ("function", "data_type", "expected"),
    [
        (
            text.title_case,
            "string",
            {
                "ANN LEE-SMITH": "Ann Lee-Smith",
                "d'ARC j.r. 3RD": "D'Arc J.R. 3Rd",
                "ÉMILE  ŽØ Ⅷⅷ": "Émile  Žø Ⅷⅷ",
                "": "",
                None: None,
            },
        ),
        (
            text.capitalize,
            "string",
            {"LEE-SMITH": "Lee-smith", "éVA": "Éva", "": "", None: None},
        ),
        (
            text.words,
            "string",
            {"tailor's 35mm 海の灯🎬x": ["tailor", "s", "35mm", "海の灯", "x"]},
        ),
        (
            numbers.whole_number,
            "string",
            {"00123": 123, " -7 ": -7}
            | dict.fromkeys(["", "AB1", "1.0", "\t1", "9" * 19]),
        ),
        (
            lambda n: numbers.floor_div(n, 7),
            "long",
            {-8: -2, -7: -1, 6: 0, 2**62: 2**62 // 7},
        ),
        (
            dates.utc_date,
            "timestamp",
            {
                "2022-04-01 00:30+01:00": date(2022, 3, 31),
                "2022-04-01 00:00": date(2022, 4, 1),
                "1969-12-31 23:59:59.999999": date(1969, 12, 31),
            },
        ),
        (
            dates.utc_text,
            "timestamp",
            {
                "2022-11-06 08:30": "2022-11-06 08:30:00+00",
                "2022-11-06 09:30": "2022-11-06 09:30:00+00",
                "2022-03-13 02:30:00.250": "2022-03-13 02:30:00.25+00",
                "0001-01-01": "0001-01-01 00:00:00+00",
            },
        ),
    ],
)
def test_column_expression(spark, function, data_type, expected):
    assert evaluate(spark, function, data_type, expected) == list(expected.values())


def test_concat_non_null_skips_nulls_but_keeps_empty_strings(spark):
    df = create_df(
        spark, "a string, b string", [("a", "b"), (None, "b"), ("", ""), (None, None)]
    )
    assert rows(df.select(text.concat_non_null("a", "b"))) == [
        ("a, b",),
        ("b",),
        (", ",),
        (None,),
    ]


def test_group_concat_sorts_skips_nulls_and_returns_null_for_all_null_group(spark):
    values = [(1, "b"), (1, None), (1, "a"), (1, "b"), (2, None)]
    names = create_df(spark, "id int, name string", values)
    result = names.groupBy("id").agg(
        text.group_concat("name"), text.group_concat("name", True)
    )
    assert sorted(rows(result)) == [(1, "a, b, b", "a, b"), (2, None, None)]


def test_decimal_sum_uses_full_precision_of_result_type(spark):
    amounts = create_df(spark, "amount decimal(5,2)", [("999.99",), ("-0.01",)])
    assert (
        amounts.select(F.sum(numbers.widen_for_sum("amount"))).schema[0].dataType
        == numbers.MONEY
    )
    assert rows(amounts.select(numbers.total("amount"))) == [(Decimal("999.98"),)]


def test_explode_date_range_returns_no_rows_for_reversed_range(spark):
    ranges = [
        (date(2022, 3, 12), date(2022, 3, 14)),
        (date(2022, 2, 1), date(2022, 1, 1)),
    ]
    days = create_df(spark, "a date, b date", ranges).select(
        dates.explode_date_range(col("a"), col("b"))
    )
    assert [day.day for (day,) in rows(days)] == [12, 13, 14]


def test_month_arithmetic_crosses_years():
    assert dates.month_start(date(2022, 2, 28), -3) == date(2021, 11, 1)
    assert dates.month_end(date(2024, 2, 1)) == date(2024, 2, 29)
    assert dates.months_in_range(date(2021, 12, 31), date(2022, 1, 1)) == [
        date(2021, 12, 1),
        date(2022, 1, 1),
    ]
