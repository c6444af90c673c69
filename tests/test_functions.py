"""Unit tests for column expressions."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tenderscreen.functions import cleaning, columns, text, times
from tests.building import collect_dicts, make_df


def apply(spark, function, values, schema="a string"):
    input_df = make_df(
        spark,
        schema,
        [value if isinstance(value, tuple) else (value,) for value in values],
    )
    result_df = input_df.select(function(*map(F.col, input_df.columns)).alias("result"))
    return [row["result"] for row in collect_dicts(result_df)]


def assert_function_outputs(spark, function, expected, schema="a string"):
    assert (
        dict(zip(expected, apply(spark, function, list(expected), schema))) == expected
    )


def test_to_text_trims_spaces_but_not_tabs(spark):
    assert_function_outputs(
        spark, cleaning.to_text, {" a b ": "a b", "\ta ": "\ta", "  ": None, None: None}
    )


def test_ids_keep_only_ascii_digits_and_preserve_leading_zeros(spark):
    assert_function_outputs(
        spark,
        cleaning.to_digits,
        {"00-1234 5678": "0012345678", "ИНН ١٢": None, "": None},
    )
    length_cases = {"0" * length: length in (10, 12) for length in (9, 10, 11, 12, 13)}
    assert_function_outputs(
        spark, cleaning.is_inn, length_cases | {"0123456789\n": False, None: False}
    )


def test_amounts_are_unsigned_decimals_rounded_half_up(spark):
    valid_cases = {
        "1 234,505": "1234.51",
        "1.005": "1.01",
        "007": "7.00",
        "0." + "4" * 60: "0.44",
    }
    invalid_inputs = [
        "-5",
        ".5",
        "5.",
        "2e5",
        "1.234,50",
        "1\xa0000",
        "5\n",
        "",
        "9" * 16 + ".995",
    ]
    expected = {raw: Decimal(value) for raw, value in valid_cases.items()}
    assert_function_outputs(
        spark, cleaning.to_amount, expected | dict.fromkeys([*invalid_inputs, "9" * 50])
    )


def test_flags_and_counts_accept_only_supported_formats(spark):
    assert_function_outputs(
        spark,
        cleaning.to_flag,
        {" Да": True, "TRUE": True, "0": False, "НЕТ": False, "yes": None},
    )
    assert_function_outputs(
        spark,
        cleaning.to_count,
        {" 02": 2, "2.0": None, "-1": None, "2147483648": None},
    )


def test_datetime_conversions_ignore_session_timezone(any_spark):
    morning = datetime(2021, 3, 4, 7, tzinfo=UTC)
    midnight = datetime(2021, 3, 4, tzinfo=UTC)
    valid_cases = {
        "2021-03-04T10:00:00.250+03:00": morning.replace(microsecond=250_000),
        " 04.03.2021 07:00:00 ": morning,
        "04.03.2021T07:00:00Z": morning,
        "2021-03-04": midnight,
    }
    invalid_inputs = [
        "31.02.2021",
        "2021-03-04 24:00:00",
        "2021-3-4",
        "2021-03-04 07:00",
        "now",
        "",
    ]
    assert_function_outputs(
        any_spark, cleaning.to_instant, valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert_function_outputs(
        any_spark,
        lambda col: cleaning.to_instant(col, "Europe/Moscow"),
        {"2021-03-04 10:00:00": morning},
    )
    assert_function_outputs(
        any_spark,
        cleaning.to_day,
        {"04.03.2021": date(2021, 3, 4), "2021-03-04 07:00:00": None},
    )
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    format_cases = {pre_epoch: "1969-12-31 23:59:59.999999", None: None}
    assert_function_outputs(any_spark, times.utc_text, format_cases, "a timestamp")


def test_pair_key_is_symmetric_and_requires_both_ids(spark):
    expected = {("2", "10"): "10__2", ("10", "2"): "10__2", ("1", None): None}
    assert_function_outputs(spark, columns.pair_key, expected, "a string, b string")


def test_url_allowlist_requires_exact_host_match(spark):
    allowed = ["HTTPS://a.example/x y", "http://a.example", "http://a.example?n=1"]
    rejected = [
        "ftp://a.example/",
        "http://a.example:80/",
        "http://me@a.example/",
        "http://A.example",
    ]
    expected = dict.fromkeys(allowed, True) | dict.fromkeys(
        [*rejected, "a.example", None], False
    )
    assert_function_outputs(
        spark, lambda url: text.is_allowed_url(url, ["a.example"]), expected
    )


def test_fragments_and_name_words_normalize_and_tokenize_text(spark):
    assert_function_outputs(
        spark,
        text.fragments,
        {" А\xa0 б\r\n\nа Б \n в\t": ["а б", "в"], " \n": [], None: []},
    )
    assert_function_outputs(
        spark,
        text.name_words,
        {"ООО «Ёлка-2»": ["ёлка", "2"], "Аорта": ["аорта"], "ИП": []},
    )
