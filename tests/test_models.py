"""Test model quality on holdout data and check that holdout rows do not leak into training."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import product
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from tests.books import BRANCH_ROWS, CATEGORY_ROWS, make_customer, transaction
from tests.support import (
    assert_same_rows,
    query,
    sample_dir,
    settings,
    to_tuples,
    write_dataset,
    read_output_table,
)
from tillbook import models
from tillbook.models.offers import OFFERS
from tillbook.models.store import load_model
from tillbook.schemas import CUSTOMERS, MONEY, TRANSACTIONS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

AFTER_CUTOFF_FILTER = "transaction_date >= DATE '2024-07-01'"


@pytest.fixture(scope="module")
def books():
    return sample_dir("sf0.01")


def write_modified_dataset(spark, base_dir, overlay_dir, transform):
    """Write a transformed fact table and return paths that overlay it on the base dataset."""
    modified_df = transform(read_table(spark, base_dir, TRANSACTIONS))
    modified_df.write.parquet(f"{overlay_dir}/bank_transactions.parquet")
    return [str(overlay_dir), base_dir]


@pytest.mark.parametrize("name", models.__all__)
def test_models_handle_edge_case_and_empty_datasets(
    spark, odd_books, empty_books, name
):
    job = getattr(models, name)
    result_df = job(spark, odd_books)
    empty_df = job(spark, empty_books)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
    values = [value for row in result_df.collect() for value in row]
    assert values and all(
        math.isfinite(value) for value in values if isinstance(value, float)
    )


def test_failure_model_meets_holdout_auc_without_leakage(spark, books, tmp_path, out):
    scores = models.predict_payment_failure(spark, books, out).collect()
    statement = f"""SELECT transaction_id, (status = 'Failed')::INT FROM bank_transactions
                    WHERE status IN ('Success', 'Failed') AND {AFTER_CUTOFF_FILTER}"""
    assert_same_rows([row[:2] for row in scores], to_tuples(query(books, statement)))

    neg_scores = sorted(row.failure_probability for row in scores if not row.failed)
    pos_scores = [row.failure_probability for row in scores if row.failed]
    auc = mean(
        bisect_left(neg_scores, p) + bisect_right(neg_scores, p) for p in pos_scores
    ) / (2 * len(neg_scores))
    assert auc >= 0.72
    assert sum(neg_scores + pos_scores) == pytest.approx(len(pos_scores), rel=0.3)
    metrics = read_output_table(spark, out, "failure_model_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)

    scores_by_id = {row.transaction_id: row.failure_probability for row in scores}
    unlabelled_df = read_table(spark, books, TRANSACTIONS).drop(
        "status", "balance_after_transaction"
    )
    rescored = (
        load_model(spark, out, "failure_model")
        .transform(unlabelled_df.filter(AFTER_CUTOFF_FILTER))
        .collect()
    )
    rescored_by_id = {row.transaction_id: row.probability[1] for row in rescored}
    assert {key: rescored_by_id[key] for key in scores_by_id} == pytest.approx(
        scores_by_id
    )

    swap_sql = f"""CASE WHEN NOT {AFTER_CUTOFF_FILTER} THEN status WHEN status = 'Failed' THEN 'Success'
                    WHEN status = 'Success' THEN 'Failed' END"""
    modified_dirs = write_modified_dataset(
        spark, books, tmp_path, lambda df: df.withColumn("status", expr(swap_sql))
    )
    result_df = models.predict_payment_failure(spark, modified_dirs).drop("failed")
    assert dict(result_df.collect()) == pytest.approx(scores_by_id, rel=1e-9)


def test_category_model_beats_majority_class_baseline(spark, books, tmp_path, out):
    result_df = models.predict_missing_category(spark, books, out)
    roles_sql = f"""SELECT transaction_id, if(category <> 'Uncategorized', 'test', 'fill'), category
                FROM bank_transactions
                WHERE category IS NULL OR category = 'Uncategorized'
                   OR {AFTER_CUTOFF_FILTER} AND category IN (SELECT category FROM category_rules)"""
    assert_same_rows(
        result_df.drop("predicted_category"), to_tuples(query(books, roles_sql))
    )

    baseline_sql = f"""WITH labelled AS (
                       FROM bank_transactions SEMI JOIN category_rules USING (category))
                   SELECT avg((category IS NOT DISTINCT FROM guess)::INT) FROM labelled
                   LEFT JOIN (SELECT transaction_type, mode(category) AS guess FROM labelled
                              WHERE NOT {AFTER_CUTOFF_FILTER} GROUP BY ALL) USING (transaction_type)
                   WHERE {AFTER_CUTOFF_FILTER}"""
    holdout_rows = result_df.filter("row_role = 'test'").collect()
    accuracy = mean(row.category == row.predicted_category for row in holdout_rows)
    assert accuracy >= query(books, baseline_sql)[0][0].as_py() + 0.2
    assert read_output_table(
        spark, out, "category_model_quality"
    ).first().accuracy == pytest.approx(accuracy)

    predictions_df = result_df.select("transaction_id", "predicted_category")
    unlabelled_df = read_table(spark, books, TRANSACTIONS).drop("category")
    scoring_df = unlabelled_df.join(predictions_df, "transaction_id", "left_semi")
    rescored_df = load_model(spark, out, "category_model").transform(scoring_df)
    assert_same_rows(rescored_df.select(predictions_df.columns), predictions_df)

    relabel_expr = expr(
        f"if({AFTER_CUTOFF_FILTER} AND category = 'Rent', 'Dining', category)"
    )
    modified_dirs = write_modified_dataset(
        spark, books, tmp_path, lambda df: df.withColumn("category", relabel_expr)
    )
    result_df = models.predict_missing_category(spark, modified_dirs)
    assert_same_rows(result_df.select(predictions_df.columns), predictions_df)


def test_rows_are_preserved_when_training_set_is_empty(spark, tmp_path):
    rows = [transaction("T1", transaction_date=date(2024, 9, 1))]
    data_dir = write_dataset(
        tmp_path, bank_transactions=rows, category_rules=CATEGORY_ROWS
    )
    categories_df = models.predict_missing_category(spark, data_dir)
    assert_same_rows(categories_df, [("T1", "test", "Groceries", None)])
    assert_same_rows(models.predict_payment_failure(spark, data_dir), [("T1", 0, 0.5)])


def test_segments_converge_with_low_within_cluster_variance(spark, books, out):
    statement = """SELECT customer_id, category, sum(amount)::DOUBLE
                   FROM bank_transactions
                   SEMI JOIN category_rules USING (category, transaction_type)
                   WHERE transaction_type = 'Debit' AND is_outlier = 0 AND amount > 0
                   GROUP BY ALL"""
    spend = defaultdict(Counter)
    for customer_id, category, amount in to_tuples(query(books, statement)):
        spend[customer_id][category] = amount
    categories = sorted(set().union(*spend.values()))

    rows = models.customer_segments(spark, books, out).collect()
    assert {row.customer_id: float(row.total_spend) for row in rows} == pytest.approx(
        {customer_id: amounts.total() for customer_id, amounts in spend.items()}
    )
    profiles = np.array(
        [[spend[row.customer_id][name] for name in categories] for row in rows]
    )
    profiles /= profiles.sum(axis=1, keepdims=True)
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 0.001) >= 0.99
    assert np.sum(assigned_distances**2) <= 0.6 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )
    for segment, size, profile in read_output_table(spark, out, "segments").collect():
        assert size == np.sum(segments == segment)
        assert [profile[name] for name in categories] == pytest.approx(
            centroids[segment]
        )


def test_five_distinct_profiles_yield_five_segments_despite_near_duplicates(
    spark, tmp_path
):
    profiles = (
        [(1, 0)] * 200
        + [(0, 1)] * 200
        + [(1_000, 1), (1_000_000, 1), (1_000_000_000, 1)]
    )
    rows = [
        transaction(f"{category}{i}", amount, customer_id=f"C{i}", category=category)
        for i, profile in enumerate(profiles)
        for category, amount in zip(["Groceries", "Rent"], profile)
    ]
    data_dir = write_dataset(
        tmp_path, bank_transactions=rows, category_rules=CATEGORY_ROWS
    )
    assignments = models.customer_segments(spark, data_dir).collect()
    assert {row.segment for row in assignments} == set(range(5))


def test_forecast_extrapolates_seasonality_and_trend(spark, tmp_path):
    rows = [
        transaction(
            f"T{year}{month}",
            month * 2 ** (year - 2020),
            transaction_date=date(year, month, 3),
        )
        for year in (2023, 2024)
        for month in range(1, 13)
    ]
    data_dir = write_dataset(
        tmp_path,
        bank_branches=BRANCH_ROWS,
        bank_customers=[make_customer()],
        bank_transactions=rows,
    )
    result = models.forecast_monthly_spend(spark, data_dir).orderBy("month").collect()
    assert [row[1:4] for row in result] == [
        *((f"2024-{month}", "backtest", month * 16) for month in (10, 11, 12)),
        *((f"2025-0{month}", "future", None) for month in (1, 2, 3)),
    ]
    assert [row.forecast_spend for row in result] == pytest.approx(
        [160, 176, 192, 32, 64, 96]
    )


def test_backtest_beats_naive_baseline_without_leakage(spark, books, tmp_path, out):
    def run_backtest(data_dir, output_dir=None):
        forecasts_df = models.forecast_monthly_spend(spark, data_dir, output_dir)
        return forecasts_df.filter("phase = 'backtest'")

    backtest_df = run_backtest(books, out)
    errors_df = read_output_table(spark, out, "backtest_error")
    error, naive_error = (
        errors_df.groupBy().sum("absolute_error", "naive_error").first()
    )
    assert error == pytest.approx(
        sum(abs(row[4] - float(row[3])) for row in backtest_df.collect())
    )
    assert error <= 0.75 * naive_error

    halve_expr = expr(
        "if(transaction_date >= DATE '2024-10-01', amount / 2, amount)"
    ).cast(MONEY)
    modified_dirs = write_modified_dataset(
        spark, books, tmp_path, lambda df: df.withColumn("amount", halve_expr)
    )
    assert_same_rows(
        run_backtest(modified_dirs).drop("actual_spend"),
        backtest_df.drop("actual_spend"),
    )


def test_offers_beat_popularity_baseline_on_holdout_purchases(spark, books, tmp_path):
    train_dirs = write_modified_dataset(
        spark, books, tmp_path, lambda df: df.filter(f"NOT {AFTER_CUTOFF_FILTER}")
    )
    offers = models.recommend_product_offers(spark, train_dirs).collect()
    customer_ids = query(books, "SELECT customer_id FROM bank_customers")[0].to_pylist()
    assert sorted(row[:2] for row in offers) == sorted(product(customer_ids, (1, 2, 3)))

    offer_map = {
        category: offer
        for offer, categories in OFFERS.items()
        for category in categories
    }
    statement = f"SELECT customer_id, category FROM bank_transactions WHERE {AFTER_CUTOFF_FILTER}"
    holdout_rows = to_tuples(query(books, statement))
    purchases = [
        (customer_id, offer_map[category])
        for customer_id, category in holdout_rows
        if category in offer_map
    ]
    recommended = {(row.customer_id, row.offer) for row in offers}
    assert len(recommended) == len(offers)
    hits = sum(purchase in recommended for purchase in purchases)
    baseline_hits = sum(
        n for _, n in Counter(offer for _, offer in purchases).most_common(3)
    )
    assert hits > 1.2 * baseline_hits


@pytest.mark.parametrize(
    "job", [models.customer_segments, models.recommend_product_offers]
)
def test_results_for_many_customers_are_independent_of_partition_count(
    spark, tmp_path, job
):
    categories = (
        "array('Groceries', 'Rent', 'Travel', 'Dining', 'Utilities', 'Shopping')"
    )
    data_dir = write_dataset(tmp_path, bank_transactions=[transaction("T")])
    seed_df, base_customers_df = (
        read_table(spark, data_dir, table) for table in (TRANSACTIONS, CUSTOMERS)
    )
    facts_df = seed_df.withColumn(
        "n", explode(sequence(lit(0), lit(191_999)))
    ).withColumns(
        {
            "customer_id": expr("concat('C', n % 16000)"),
            "category": expr(f"{categories}[(n % 5 + pmod(hash(n), 9) div 4) % 6]"),
            "amount": expr("CAST(1 + pmod(hash(n, 1), 9999) / 100 AS decimal(12,2))"),
        }
    )
    customers_df = facts_df.select(
        "customer_id", "customer_name", "city", "account_type"
    ).distinct()
    customers_df = customers_df.unionByName(base_customers_df, allowMissingColumns=True)
    tables = {
        TRANSACTIONS.name: materialize(facts_df),
        CUSTOMERS.name: materialize(customers_df),
    }

    def run_with_partitions(num_partitions):
        no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
        with settings(
            spark, no_coalesce_conf | {"spark.sql.shuffle.partitions": num_partitions}
        ):
            return to_tuples(job(spark, tables).toArrow())

    first_result = run_with_partitions(3)
    second_result = run_with_partitions(4)
    assert len({row[0] for row in first_result}) == 16_000
    assert_same_rows(first_result, second_result)
