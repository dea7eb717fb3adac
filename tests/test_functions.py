"""Test column expressions against known examples and pure Python reference implementations."""

import csv
import io
import math
import re
import sys
import unicodedata
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import NAN
from trackside.functions.csv_text import header_fields, split_fields, split_records
from trackside.functions.dates import local_day, local_time, month_start, to_day
from trackside.functions.geo import parse_coordinates, distance_km
from trackside.functions.missing import (
    MISSING_TOKENS,
    count_missing_in_row,
    token_to_null,
)
from trackside.functions.numbers import to_count, to_number
from trackside.functions.text import is_numeral, normalize_name, zero_pad_code, trigrams
from trackside.operators.columns import create_small_df

few_examples = settings(max_examples=8, deadline=None, database=None)


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    # Spark evaluates a local relation during planning; coalesce forces it to run a task.
    df = df.coalesce(1)
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, cases: dict, data_type="string") -> None:
    assert (
        dict(zip(cases, evaluate(spark, column_fn, cases, data_type), strict=True))
        == cases
    )


def reference_name_key(name: str) -> str:
    ascii_name = "".join(filter(str.isascii, unicodedata.normalize("NFKD", name)))
    return " ".join(re.findall("[A-Z0-9]+", ascii_name.upper()))


def test_normalize_name_examples(spark):
    cases = {
        "Mâcon  Loché-TGV": "MACON LOCHE TGV",
        "L'Île": "L ILE",
        "L’Île": "LILE",
        "Œuf": "UF",
        "Straße": "STRAE",
        "ﬁn\N{NO-BREAK SPACE}½": "FIN 12",
        "---": "",
        None: None,
    }
    assert_maps(spark, normalize_name, cases)


def test_normalize_name_matches_nfkd_reference_for_all_assigned_characters(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    ]
    names = [f"a{c}b" for c in assigned[:512]]
    names += [
        "x".join(assigned[start : start + 200])
        for start in range(0, len(assigned), 200)
    ]
    assert evaluate(spark, normalize_name, names) == [
        reference_name_key(name) for name in names
    ]


@few_examples
@given(st.lists(st.text(max_size=20), min_size=20))
def test_normalize_name_is_idempotent(spark, names):
    keys = evaluate(spark, normalize_name, names)
    assert (
        keys
        == [reference_name_key(name) for name in names]
        == evaluate(spark, normalize_name, keys)
    )


def test_zero_pad_code_cleans_and_pads_without_truncating(spark):
    cases = {
        "1033.0": "01033",
        "2a004": "2a004",
        "1.05": "00015",
        "1..00": "001.0",
        "\t75\N{NO-BREAK SPACE}\n": "00075",
        "7 5": "007 5",
        "-5": "-0005",
        "NaN": "00NaN",
        **dict.fromkeys(["nan ", "None", "<NA>", "", ".0", None]),
    }
    assert_maps(spark, lambda code: zero_pad_code(code, 5), cases)
    assert_maps(
        spark, lambda code: zero_pad_code(code, 2), {1.0: "01", 971.0: "971"}, "double"
    )


def test_is_numeral_accepts_only_numeric_characters(spark):
    cases = {"0": True, "12": True, "½": True} | dict.fromkeys(
        ["1.5", "-1", "", "12\n"], False
    )
    assert_maps(spark, is_numeral, cases)


def test_trigrams_are_distinct_and_unpadded(spark):
    assert_maps(spark, trigrams, {"AB": [], "A B": ["A B"], "AAAAB": ["AAA", "AAB"]})


def test_to_number_parses_only_finite_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["12,5", "1 204", "nan", "Infinity", "1d", "1e999", ".", "", None]
    )
    assert_maps(
        spark, to_number, {" -1.5e2 ": -150.0, "+.5": 0.5, "3.": 3.0} | invalid_cases
    )


def test_to_count_parses_only_integers(spark):
    invalid_cases = dict.fromkeys(
        ["3.5", "3.00", "+3", "1e2", "9223372036854775808", None]
    )
    assert_maps(
        spark,
        to_count,
        {" -3.0 ": -3, "9223372036854775807": 2**63 - 1} | invalid_cases,
    )


def test_latitude_and_longitude_are_parsed_independently(spark):
    cases = {
        "48.8, 2.3": [48.8, 2.3],
        "1,2,3": [1.0, 2.0],
        "x,2": [None, 2.0],
        "48.8": [48.8, None],
        None: [None, None],
    }
    assert_maps(
        spark, lambda position: F.array(*parse_coordinates(position).values()), cases
    )


def test_to_day_parses_only_iso_month_or_date(spark):
    invalid_dates = [
        "2023-02-30",
        "2023-13",
        "2023-5",
        " 2023-05",
        "2023-05\n",
        "2023",
        "0000-01",
    ]
    valid_cases = {"2024-02": date(2024, 2, 1), "2024-02-29": date(2024, 2, 29)}
    assert_maps(spark, to_day, valid_cases | dict.fromkeys([*invalid_dates, None]))
    assert_maps(spark, month_start, {date(2024, 2, 29): date(2024, 2, 1)}, "date")


def test_local_time_is_timezone_naive(spark):
    cases = {
        -1: datetime(1969, 12, 31, 23, 59, 59),
        1_710_037_800: datetime(2024, 3, 10, 2, 30),
    }
    assert_maps(spark, local_time, cases, "bigint")
    assert_maps(
        spark,
        local_day,
        {seconds: timestamp.date() for seconds, timestamp in cases.items()},
        "bigint",
    )


def test_token_to_null_requires_exact_match(spark):
    unchanged_cases = {text: text for text in [" NA", "na", "0", " "]}
    assert_maps(spark, token_to_null, dict.fromkeys(MISSING_TOKENS) | unchanged_cases)


def test_missing_count_includes_nan_but_not_nan_string(spark):
    df = spark.createDataFrame([("nan", NAN, None)], "`a.b` string, c double, d int")
    assert df.select(count_missing_in_row(df.schema)).first()[0] == 2


def test_distance_across_antimeridian(spark):
    df = create_small_df(
        spark, [(0.0, 179.5, 0.0, -179.5)], "a double, b double, c double, d double"
    )
    assert df.select(distance_km(*"abcd")).first()[0] == pytest.approx(
        6371 * math.pi / 180
    )


def parse_csv(text):
    separator = F.lit(";")
    return F.transform(
        split_records(text, separator), lambda record: split_fields(record, separator)
    )


@few_examples
@given(
    st.lists(
        st.lists(st.text('ab;,"\r\n \\é', max_size=6), min_size=1, max_size=4),
        min_size=20,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_parsing_round_trips_records(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quoting=quoting).writerows(records)
    assert evaluate(spark, parse_csv, [buffer.getvalue()]) == [records]


def test_csv_parsing_handles_large_field(spark):
    field = 'a "b";\n' * 100_000
    assert evaluate(spark, parse_csv, ['x;"' + field.replace('"', '""') + '"']) == [
        [["x", field]]
    ]


def test_header_is_first_non_empty_line(spark):
    bom = "\N{BYTE ORDER MARK}"
    cases = {
        f'{bom}"a";b\r\n1': ["a", "b"],
        f"{bom}\n\r\na\n": ["a"],
        bom: None,
        "": None,
    }
    assert_maps(spark, lambda text: header_fields(text, F.lit(";")), cases)
