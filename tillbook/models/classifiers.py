"""Transaction-level classifiers for payment failure and category.

Both are trained on rows before a cutoff date and tested on the rest. The features have low
cardinality, so distinct combinations are pre-aggregated into weighted rows, and training scans
the fact table once regardless of the number of iterations. Saved models include the feature
stages, so `load_model(...).transform(df)` scores raw fact rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    FeatureHasher,
    IndexToString,
    SQLTransformer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tillbook.functions.banking import UNCATEGORIZED, has_status
from tillbook.functions.dates import HOUR_SQL
from tillbook.models.store import save_model
from tillbook.operators.keys import with_membership
from tillbook.schemas import CATEGORY_RULES, TRANSACTIONS
from tillbook.session import create_literal_df, run_concurrently
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import DataDir, read_table

CUTOFF_DATE = "2024-07-01"
NUM_FEATURES = 2048

# Features are SQL expressions over a fact row. Strings are hashed into indicator features, so
# unseen and null values need no special handling.
FAILURE_FEATURES = {
    "mode": "payment_mode",
    "kind": "transaction_type",
    "account": "account_type",
    "daypart": f"CASE WHEN {HOUR_SQL} < 5 THEN 'night' WHEN {HOUR_SQL} < 18 THEN 'day' END",
    "size": "round(2 * log2(greatest(amount, 1))) / 2",
}
CATEGORY_FEATURES = {
    "mode": "payment_mode",
    "kind": "transaction_type",
    "hour": f"string({HOUR_SQL} div 2)",
    "day": "string(least(day(transaction_date), 8))",
    "size": "string(floor(2 * log2(amount)))",
    "evenness": "CASE WHEN amount % 100 = 0 THEN 'hundreds' WHEN amount > 0 THEN 'uneven' END",
}


class _FeaturePipeline:
    """Builds the feature vectorization stages and the aggregated, weighted training set."""

    def __init__(self, features: dict[str, str]):
        self.names = [f"feature_{name}" for name in features]
        exprs = ", ".join(
            f"{sql} AS {name}" for name, sql in zip(self.names, features.values())
        )
        self.derive = SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")
        self.encode = FeatureHasher(
            numFeatures=NUM_FEATURES, inputCols=self.names, outputCol="features"
        )

    def combinations(self, df: DataFrame, label_col: str) -> DataFrame:
        counts = self.derive.transform(df).groupBy(*self.names, label_col).count()
        return materialize(counts.withColumnRenamed("count", "weight"))


def _is_before(cut_off: str) -> Column:
    return col("transaction_date") < lit(cut_off).cast("date")


def _fit_failure_model(train_df: DataFrame) -> PipelineModel:
    features = _FeaturePipeline(FAILURE_FEATURES)
    # Add one featureless row per class so the fit is defined even if a class is missing.
    prior_df = create_literal_df(
        train_df.sparkSession, [(0, 1), (1, 1)], "failed int, weight long"
    )
    observed_df = features.combinations(train_df, "failed")
    weighted_df = observed_df.unionByName(
        prior_df.coalesce(1), allowMissingColumns=True
    )
    # This L2 penalty is a standard normal prior on each coefficient; it weakens as the data grows.
    reg_param = 1 / weighted_df.agg(F.sum("weight")).first()[0]
    estimator = LogisticRegression(
        labelCol="failed",
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        tol=1e-4,
    )
    model = estimator.fit(features.encode.transform(weighted_df))
    return PipelineModel([features.derive, features.encode, model])


def failure_model_quality(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC (ties count as half), the failure rate and the mean predicted probability.

    Scores are rounded to five decimal places to bound the number of rows sorted.
    """
    score_bins = scores.groupBy(F.round("failure_probability", 5).alias("score")).agg(
        F.sum("failed").cast("double").alias("failures"),
        F.sum(1 - col("failed")).alias("successes"),
        F.sum("failure_probability").alias("expected"),
    )
    successes_below = (
        F.sum("successes").over(Window.orderBy("score")) - col("successes") / 2
    )
    return score_bins.withColumn("outranked", successes_below).selectExpr(
        "CAST(coalesce(sum(failures + successes), 0) AS long) AS scored_rows",
        "sum(failures) / sum(failures + successes) AS failed_share",
        "sum(expected) / sum(failures + successes) AS mean_probability",
        "try_divide(sum(failures * outranked), sum(failures) * sum(successes)) AS area_under_roc",
    )


def predict_payment_failure(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    cut_off: str = CUTOFF_DATE,
) -> DataFrame:
    """Train a logistic regression for payment failure and score payments on or after `cut_off`.

    Writes `failure_scores`, `failure_model_quality` and the model `failure_model`.
    """
    labelled_df = (
        read_table(spark, data_dir, TRANSACTIONS)
        .filter(has_status("Success", "Failed"))
        .withColumn("failed", has_status("Failed").cast("int"))
    )
    model = _fit_failure_model(labelled_df.filter(_is_before(cut_off)))
    outputs = OutputFolder(spark, output_dir, "predict_payment_failure")

    def score_test_set() -> DataFrame:
        probability = vector_to_array(col("probability"))[1].alias(
            "failure_probability"
        )
        predictions = model.transform(labelled_df.filter(~_is_before(cut_off)))
        scores = predictions.select("transaction_id", "failed", probability)
        scores = outputs.table("failure_scores").replace(scores)
        outputs.table("failure_model_quality").replace(failure_model_quality(scores))
        return scores

    return run_concurrently(
        spark, score_test_set, partial(save_model, outputs, "failure_model", model)
    )[0]


def _fit_category_model(train_df: DataFrame) -> PipelineModel | None:
    features = _FeaturePipeline(CATEGORY_FEATURES)
    weighted_df = features.combinations(train_df, "category")
    indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(weighted_df)
    if not indexer_model.labels:
        return None
    estimator = NaiveBayes(weightCol="weight", smoothing=0.05)
    model = estimator.fit(
        features.encode.transform(indexer_model.transform(weighted_df))
    )
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=indexer_model.labels,
    )
    return PipelineModel([features.derive, features.encode, model, label_converter])


def predict_missing_category(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    cut_off: str = CUTOFF_DATE,
) -> DataFrame:
    """Train a naive Bayes classifier and predict a category for each uncategorised transaction.

    Those rows have `row_role` 'fill'. Labelled rows on or after `cut_off` are also scored, as
    'test'. Writes `category_predictions`, `category_model_quality` and the model `category_model`.
    """
    known_categories = read_table(spark, data_dir, CATEGORY_RULES).select("category")
    transactions = read_table(spark, data_dir, TRANSACTIONS)
    flagged_df = with_membership(transactions, "category", known_categories, "labelled")
    is_uncategorised = isnull("category") | (col("category") == UNCATEGORIZED)
    is_labelled = col("labelled") & ~is_uncategorised
    role = when(is_uncategorised, "fill").when(
        is_labelled & ~_is_before(cut_off), "test"
    )
    scoring_df = flagged_df.withColumn("row_role", role).dropna(subset="row_role")

    model = _fit_category_model(flagged_df.filter(is_labelled & _is_before(cut_off)))
    outputs = OutputFolder(spark, output_dir, "predict_missing_category")

    def write_outputs(df: DataFrame) -> DataFrame:
        predictions = outputs.table("category_predictions").replace(
            df.select("transaction_id", "row_role", "category", "predicted_category")
        )
        metrics = predictions.filter("row_role = 'test'").selectExpr(
            "count(*) AS test_rows",
            "avg(int(category <=> predicted_category)) AS accuracy",
        )
        outputs.table("category_model_quality").replace(metrics)
        return predictions

    if model is None:
        return write_outputs(
            scoring_df.withColumn("predicted_category", lit(None).cast("string"))
        )
    save = partial(save_model, outputs, "category_model", model)
    return run_concurrently(
        spark, partial(write_outputs, model.transform(scoring_df)), save
    )[0]
