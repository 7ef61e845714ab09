"""Test column functions against hand-computed cases and Python's standard library.

The malformed text in these cases is synthetic.
"""

import csv
import io
import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.books import EM_SPACE, NO_BREAK_SPACE, money
from tillbook.functions.csv import (
    format_record,
    get_record_error,
    parse_record,
    without_final_return,
)
from tillbook.functions.dates import parse_date
from tillbook.functions.money import parse_money, percentage, rounded_ratio
from tillbook.functions.text import (
    WHITE_SPACE,
    is_blank,
    tidy_name,
    title_case,
    trimmed,
)

property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_func, cases):
    """Apply a column function and return a dict mapping each input string to its result."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(cases), pa.string())}))
    return dict(df.select("text", column_func(col("text"))).collect())


def test_trimmed_strips_only_leading_and_trailing_whitespace(spark):
    cases = {
        f"\t{NO_BREAK_SPACE} a  b\r\n{EM_SPACE}": "a  b",
        "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
        f" {NO_BREAK_SPACE}\t": None,
        "é": "é",
        "": None,
        None: None,
    }
    assert evaluate(spark, trimmed, cases) == cases


def test_is_blank_matches_null_after_trimming(spark):
    characters = [chr(code) for code in range(0x3100)] + [
        "\N{ZERO WIDTH NO-BREAK SPACE}"
    ]
    expected = {text: text in WHITE_SPACE for text in characters} | {
        "": True,
        None: True,
    }
    assert evaluate(spark, is_blank, expected) == expected
    assert evaluate(spark, lambda text: trimmed(text).isNull(), expected) == expected


def test_title_case_capitalises_each_run_of_letters(spark):
    cases = {
        "d'SOUZA-rao": "D'Souza-Rao",
        "éLU  nüv": "Élu  Nüv",
        "r2d2 & co.": "R2D2 & Co.",
        " a\tb 1 ": " A\tB 1 ",
        "$1 \\x": "$1 \\X",
        None: None,
    }
    assert evaluate(spark, title_case, cases) == cases


@property_test_settings
@given(st.lists(st.text("abZéÜñ '-.1\t"), min_size=40, max_size=40))
def test_title_case_matches_python(spark, texts):
    assert evaluate(spark, title_case, texts) == {text: text.title() for text in texts}
    expected_names = {text: " ".join(text.title().split()) or None for text in texts}
    assert evaluate(spark, tidy_name, texts) == expected_names


def test_parse_money(spark):
    valid = {
        "₹1,23,456.70": "123456.70",
        f" ₹ 5{NO_BREAK_SPACE}": "5",
        "+7.": "7",
        ".5": "0.50",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0.004" + "9" * 50: "0",
        "0" * 50 + "1": "1",
        "9999999999.994": "9999999999.99",
    }
    invalid = ["9999999999.995", "1e3", "NaN", "4 750", "(3)", "1.2.3", "१२"]
    invalid += ["₹", ".", "-", "", None]
    expected = {text: money(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, parse_money, expected) == expected


def test_parse_date(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "03/05/2024": date(2024, 5, 3),
        "03-05-2024": date(2024, 3, 5),
        "05-sEP-2024": date(2024, 9, 5),
    }
    invalid = [
        *[
            "2023-02-29",
            "31/04/2024",
            "13-01-2024",
            "5/1/2024",
            "2024-1-5",
            "0000-01-01",
        ],
        *[
            "2024-01-01 00:00:00",
            "2024-01-01\n",
            "01-Foo-2024",
            "01-anF-2024",
            "01/01/24",
        ],
        *["", None],
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parse_date, expected) == expected


def round_half_away_from_zero(quotient: Fraction) -> Decimal:
    cents = math.floor(abs(quotient) * 100 + Fraction(1, 2))
    return Decimal(cents if quotient > 0 else -cents).scaleb(-2)


def test_ratios_are_rounded_exactly_once(spark):
    pairs = [
        ("1181355.39", "6"),
        ("-0.01", "2"),
        ("0.01", "-2"),
        ("1", "3"),
        # Just under half a cent: double rounding would incorrectly round this up.
        ("4999999999999999.99", "1000000000000000000"),
        ("99999999999999.99", "0.01"),
        ("5", "0"),
    ]
    df = spark.createDataFrame(
        [tuple(map(Decimal, pair)) for pair in pairs],
        "part decimal(22,2), whole decimal(22,2)",
    )
    result_df = df.select(
        "*", rounded_ratio(df.part, df.whole), percentage(df.part, df.whole)
    )
    for numerator, denominator, ratio, percent in result_df.collect():
        if denominator:
            assert ratio == round_half_away_from_zero(
                Fraction(numerator) / Fraction(denominator)
            )
            assert percent == round_half_away_from_zero(
                100 * Fraction(numerator) / Fraction(denominator)
            )
        else:
            assert ratio is None and percent is None


def test_detects_malformed_csv_records(spark):
    cases = {
        'a,"b,""c""",': None,
        ",,": None,
        '"' + 'long ""note"", ' * 20_000 + '",b,c': None,
        "a,b": "wrong_field_count",
        "a,b,c,": "wrong_field_count",
        "," * 50_000: "wrong_field_count",
        'a,"b,c': "bad_quoting",
        'a,b"b,c': "bad_quoting",
        'a,"b"b,c': "bad_quoting",
        'a, "b",c': "bad_quoting",
    }
    assert evaluate(spark, lambda line: get_record_error(line, 3), cases) == cases


def test_strips_only_one_trailing_carriage_return(spark):
    cases = {"é\r": "é", "a\r\r": "a\r", "a\rb": "a\rb", "\r": "", "": ""}
    assert evaluate(spark, without_final_return, cases) == cases


@property_test_settings
@given(
    st.lists(
        st.tuples(*[st.text('a₹ ,"\\#\t\r', max_size=6)] * 3), min_size=60, max_size=60
    )
)
def test_record_parsing_and_formatting_match_csv_module(spark, records):
    def to_csv_line(record, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    columns = ["a", "b", "c"]
    cases = {
        to_csv_line(record, quoting): tuple(value or None for value in record)
        for record in records
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    }
    assert evaluate(spark, lambda line: parse_record(line, columns), cases) == cases
    assert set(
        evaluate(spark, lambda line: get_record_error(line, 3), cases).values()
    ) == {None}

    df = spark.createDataFrame(pa.table(list(zip(*records)), columns))
    formatted = [line for (line,) in df.select(format_record(columns)).collect()]
    assert formatted == [to_csv_line(record, csv.QUOTE_MINIMAL) for record in records]
