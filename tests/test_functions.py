from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from schedule_audit.cluster import create_small_df
from schedule_audit.functions.coordinates import latitude_degrees, longitude_degrees
from schedule_audit.functions.dates import parse_date
from schedule_audit.functions.numbers import (
    parse_count_label,
    parse_number,
    row_sum,
    total,
)
from schedule_audit.functions.text import clean_identifier, loose_identifier, trigrams
from schedule_audit.functions.vin import vin_status
from schedule_audit.plans.intake.cleaning import parse_dates
from tests.records import building


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each string to its expected value."""

    def assert_outputs(column_fn, cases):
        input_df = create_small_df(
            spark, [(text,) for text in cases], "text string"
        ).repartition(1)
        assert dict(input_df.select("text", column_fn(col("text"))).collect()) == cases

    return assert_outputs


def test_clean_identifier_strips_formula_wrappers_and_whitespace(check):
    cases = {
        '="001 902"': "001902",
        "0\t1\u00a02\u20093\u30004\x85\n": "01234",
        "0\u200b1": "0\u200b1",
        "aB-1'": "aB-1'",
        '=""': "",
        '="': "",
        '="a"b=c"': "abc",
        '="é😀"': "é😀",
        "": "",
        None: None,
    }
    check(clean_identifier, cases)
    check(lambda text: clean_identifier(clean_identifier(text)), cases)


def test_loose_identifier_normalizes_typos(check):
    check(
        loose_identifier,
        {"OO1o2": "102", "0-12 ": "12", "000": None, "x": None, None: None},
    )


def test_trigrams_are_distinct(check):
    check(trigrams, {"ababa": ["aba", "bab"], "ab": []})


def test_parse_date_reads_month_first_and_drops_time(check):
    valid_inputs = [
        "3/7/2010",
        "03/07/2010",
        "3/7/2010 1:05:00 PM",
        "3/7/2010 12:00:00 AM",
        "2010-03-07",
    ]
    valid_inputs += ["2010-03-07T23:59:59", "2010-03-07 00:00:00"]
    check(parse_date, dict.fromkeys(valid_inputs, date(2010, 3, 7)))
    check(parse_date, {"1/1/1900": date(1900, 1, 1), "2/29/2024": date(2024, 2, 29)})


def test_parse_date_returns_null_for_unsupported_formats_and_invalid_dates(check):
    invalid_inputs = [
        "13/1/2010",
        "2/29/2023",
        "0/1/2010",
        "6/7/15",
        "2010-3-7",
        "2010",
        "1/1/0000",
        "",
    ]
    invalid_inputs += [
        "3/7/2010 13:05:00",
        "3/7/2010 0:05:00 AM",
        "2010-03-07 24:00:00",
        "2010-03-07T",
    ]
    invalid_inputs += [
        "2010-03-07 1:05:00 PM",
        " 3/7/2010",
        "3/7/2010\n",
        "٣/٧/٢٠١٠",
        "pending",
        None,
    ]
    check(parse_date, dict.fromkeys(invalid_inputs))


def test_parse_date_accepts_extra_formats(check):
    cases = {"07.03.2010": date(2010, 3, 7), "3/7/2010": date(2010, 3, 7), "soon": None}
    check(lambda text: parse_date(text, ["dd.MM.yyyy"]), cases)


def test_strict_mode_raises_on_unparseable_date_but_allows_null(spark, tables_of):
    valid_tables = tables_of(building_rows=[building(), building(inspected_on=None)])
    assert len(parse_dates(spark, valid_tables.folder, strict=True).collect()) == 2
    invalid_tables = tables_of(building_rows=[building(inspected_on="pending")])
    with pytest.raises(SparkRuntimeException, match="unreadable date: pending"):
        parse_dates(spark, invalid_tables.folder, strict=True).collect()


def test_parse_number_as_int_accepts_commas_and_rejects_fractions(check):
    cases = {"1,234": 1234, "-007": -7, "2147483647": 2**31 - 1, "0" * 50 + "5": 5}
    invalid_inputs = ["2147483648", "1.0", "+1", "1e3", " 1", "-", "", "$1", None]
    check(lambda text: parse_number(text, "int"), cases | dict.fromkeys(invalid_inputs))


def test_parse_number_as_decimal_is_exact_and_rounds_half_away_from_zero(check):
    cases = {
        "1,234.5": "1234.50",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0." + "4" * 60: "0.44",
    }
    cases["9" * 16 + ".99"] = "9" * 16 + ".99"
    invalid_inputs = ["9" * 16 + ".995", "1.", ".5", "1.2.3", "NaN", "TBD"]
    expected = {
        text: Decimal(amount) for text, amount in cases.items()
    } | dict.fromkeys(invalid_inputs)
    check(lambda text: parse_number(text, "decimal(18,2)"), expected)


def test_parse_count_label(check):
    cases = {
        "(1,234 records selected)": 1234,
        "(\u00a00  records selected )": 0,
        "7": 7,
    }
    invalid_inputs = [
        "(records selected)",
        "(1 record selected)",
        "(-1 records selected)",
        "9" * 19,
        None,
    ]
    check(parse_count_label, cases | dict.fromkeys(invalid_inputs))


def test_sums_treat_null_as_zero(spark):
    amounts_df = create_small_df(
        spark, [(100, None, 5), (None, 20, None)], "a int, b int, c int"
    )
    assert [row[0] for row in amounts_df.select(row_sum("a", "b", "c")).collect()] == [
        105,
        20,
    ]
    assert amounts_df.select(total("a", "b", "c")).first()[0] == 125
    assert amounts_df.limit(0).select(total("a", "b", "c")).first()[0] == 0


def test_coordinates_parse_to_decimal_degrees(check):
    invalid_inputs = [
        "N 90 00.1",
        "N 30 60",
        "N 30",
        "n 30 15",
        "W 30 15",
        "N 30 15.",
        "30.25",
        "N 30 15\n",
    ]
    cases = {"N 30 15.000": 30.25, "S 5 30": -5.5, "N 090 0": 90.0}
    check(latitude_degrees, cases | dict.fromkeys(invalid_inputs))
    check(longitude_degrees, {"W 097 45": -97.75, "E 180 00": 180.0, "W 180 01": None})


def test_vin_status_reports_errors_in_order_of_precedence(check):
    cases = {
        "1M8GDM9AXKP042788": "ok",
        "11111111111111111": "ok",
        "1M8GDM9A1KP042788": "bad_check_digit",
        "1M8GDM9AXKP04278O": "bad_character",
        "😀" * 17: "bad_character",
        "UNKNOWN": "bad_length",
        "": "missing",
        None: "missing",
    }
    check(vin_status, cases)
