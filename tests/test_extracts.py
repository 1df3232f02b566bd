from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType
from reelmart.schema import COUNTRY, PAYMENT, SOURCE_TABLES, STAFF, Table
from reelmart.sources.extracts import (
    ExtractFolder,
    extract_line,
    parse_lines,
    get_valid_rows,
)
from tests.compare import rows
from tests.data import at, create_df, table

TRICKY_TEXT = (
    st.none() | st.text('\\\t\n\r"{}, NULnt\0é🎬') | st.sampled_from(["NULL", "\\N"])
)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            TRICKY_TEXT, st.none() | st.lists(TRICKY_TEXT), st.none() | st.binary()
        ),
        min_size=20,
    )
)
def test_string_array_and_binary_values_round_trip(spark, values):
    ddl = "text string, texts array<string>, bytes binary"
    schema = StructType.fromDDL(ddl)
    lines = create_df(spark, ddl, values).select(extract_line(schema).alias("line"))
    parsed = parse_lines(lines, Table("sample", tuple(schema), primary_key=()))
    assert rows(get_valid_rows(parsed)) == values


def test_reads_plain_database_dump_files(spark, tmp_path):
    # The employee and password are fictitious.
    staff = (
        "1\tAnn\tLee\t3\t\t1\tt\tann\tnot-a-hash\t2022-05-16 15:13:11.5+01\t\\\\x89ff\n"
    )
    (tmp_path / "staff.csv").write_text(staff)
    for name in ("payment_p2022_01.csv", "payment_p2022_02.csv", "payment.csv"):
        (tmp_path / name).write_text("1\t2\t3\t4\t-0.5\t2022-01-31 23:00:00-05\n")
    extracts = ExtractFolder(spark, str(tmp_path))
    last_update = at("2022-05-16 14:13:11.5")
    assert rows(extracts.read(STAFF)) == [
        (1, "Ann", "Lee", 3, "", 1, True, "ann", "not-a-hash", last_update, b"\x89\xff")
    ]
    payment = (1, 2, 3, 4, Decimal("-0.50"), at("2022-02-01 04:00"))
    assert rows(extracts.read(PAYMENT)) == [payment, payment]


def test_missing_extract_error_includes_file_name(spark, tmp_path):
    extracts = ExtractFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="country.csv"):
        extracts.tables()
    with pytest.raises(FileNotFoundError, match="payment_p"):
        extracts.read(PAYMENT)


def test_malformed_line_raises_even_when_filtered_out(spark, tmp_path):
    # The line is intentionally malformed.
    (tmp_path / "country.csv").write_text("1\tNA\tyesterday\n")
    countries = ExtractFolder(spark, str(tmp_path)).read(COUNTRY)
    with pytest.raises(
        SparkRuntimeException, match="country.csv: bad_value in last_update"
    ):
        countries.filter("country_id = 2").select("country").collect()
