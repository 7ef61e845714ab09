"""Tests for the cleaning rules. The dirty raw values in these tests are synthetic."""

import io
import random
import re
from contextlib import redirect_stdout
from datetime import date, timedelta

import pytest

from tests.books import NO_BREAK_SPACE, money, make_raw_row, transaction
from tests.support import assert_matches_sql, assert_same_rows, settings, write_rows
from tillbook import plans, quality
from tillbook.cleaning import rules
from tillbook.cleaning.admission import get_valid_rows, validate_parsed_rows
from tillbook.operators.dedup import deduplicate_with_counts
from tillbook.schemas import CUSTOMERS, STAGING
from tillbook.sources.default_rules import CATEGORIES, SPELLINGS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table


def write_raw_export(data_dir, rows):
    """Write only a raw export to the data directory, so that the default rules apply."""
    write_rows(data_dir / f"{STAGING.name}.parquet", STAGING, rows)
    return str(data_dir)


def test_default_rules_are_consistent():
    for mapping in SPELLINGS.values():
        assert all(spelling == spelling.strip().lower() for spelling in mapping)
        assert all(
            mapping[canonical.lower()] == canonical for canonical in mapping.values()
        )
    assert {name for name, _, _ in CATEGORIES} == set(SPELLINGS["category"].values())
    modes = {mode for _, _, allowed_modes in CATEGORIES for mode in allowed_modes}
    assert modes == set(SPELLINGS["payment_mode"].values())


def test_cleaning_repairs_all_recoverable_defects(spark, tmp_path):
    rng = random.Random(2)

    def add_noise(text):
        cased = rng.choice([text, text.upper(), text.lower()])
        return (
            rng.choice(["", " ", "\t"])
            + cased
            + rng.choice(["", "  ", NO_BREAK_SPACE, "\r"])
        )

    expected, raw_rows = [], []
    for i in range(300):
        raw_spellings = {
            field: rng.choice(list(mapping)) for field, mapping in SPELLINGS.items()
        }
        day = date(2023, 1, 1) + timedelta(rng.randrange(731))
        amount = money(rng.randrange(2 * 10**8)) / 100
        clean_row = transaction(
            f"T{i}",
            amount,
            customer_name=rng.choice(["Asha Rao", "Élu D'Or", "Jo-Ann Van Kor"]),
            transaction_date=day,
            balance_after_transaction=money(i),
            is_outlier=int(amount > 1_000_000),
            **{
                field: SPELLINGS[field][spelling]
                for field, spelling in raw_spellings.items()
            },
        )
        date_format = rng.choice(["%Y-%m-%d", "%d/%m/%Y", "%m-%d-%Y", "%d-%b-%Y"])
        sign = (
            rng.choice(["", "-"]) if clean_row["account_type"] == "Credit Card" else ""
        )
        raw_row = make_raw_row(
            f" T{i}",
            customer_name=add_noise(
                clean_row["customer_name"].replace(" ", rng.choice([" ", "  "]))
            ),
            transaction_date=add_noise(day.strftime(date_format)),
            transaction_type=add_noise("Debit"),
            amount=add_noise(rng.choice(["{}", "{:,}", "₹{:,}"]).format(amount)),
            balance_after_transaction=f"{sign}{i}",
            **{field: add_noise(spelling) for field, spelling in raw_spellings.items()},
        )
        expected.append(clean_row.values())
        raw_rows += [raw_row] * rng.choice([1, 1, 3])
    assert_same_rows(
        plans.clean_transactions(spark, write_raw_export(tmp_path, raw_rows)), expected
    )


@pytest.mark.parametrize(
    "job", [plans.clean_transactions, quality.staging_defect_rates]
)
def test_rules_joined_above_inline_limit_match_reference_sql(
    spark, odd_books, monkeypatch, job
):
    monkeypatch.setattr(rules, "INLINE_RULES", 3)
    assert_matches_sql(job(spark, odd_books), job, odd_books)


def test_audit_reports_overlong_values_and_invalid_times(spark, tmp_path):
    rows = [
        make_raw_row(
            "R1", category="x" * 30, city=" " + "y" * 40, transaction_time="23:59:59 "
        )
    ]
    rows += [make_raw_row("R2", category="x" * 31, transaction_time="24:00:00")] * 2
    assert_same_rows(
        quality.unfit_value_audit(spark, write_raw_export(tmp_path, rows)),
        [
            ("R2", "category", "X" + "x" * 30, "too_long", 2),
            ("R2", "transaction_time", "24:00:00", "not_a_time", 2),
        ],
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, odd_books):
    """Methods over 8000 bytes are not JIT-compiled, which makes cleaning several times slower."""
    staging_df = read_table(spark, odd_books, STAGING)
    spellings = rules.read_spelling_rules(spark, odd_books)
    medians_df = materialize(rules.compute_staging_medians(staging_df, spellings))
    parsed_df = rules.parse_raw_rows(deduplicate_with_counts(staging_df), spellings)
    validated_df = validate_parsed_rows(
        parsed_df, read_table(spark, odd_books, CUSTOMERS)
    )
    cleaned_df = rules.repair_parsed_rows(
        get_valid_rows(materialize(validated_df)), medians_df
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        with redirect_stdout(io.StringIO()) as codegen:
            validated_df.explain("codegen")
            cleaned_df.explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen.getvalue())))
        < 8000
    )
