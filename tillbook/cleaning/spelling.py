"""Audit spelling rule coverage and suggest rules for unmatched values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    levenshtein,
    lower,
    sequence,
    when,
)

from tillbook.cleaning.rules import SPELLING_FIELD_DEFAULTS
from tillbook.functions.text import empty_to_null, title_case, trimmed
from tillbook.schemas import SPELLING_RULES, STAGING
from tillbook.sources.tables import DataDir, read_table


def _count_raw_spellings(staging_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Count rows per field and raw value, adding `value`, `spelling` and `canonical` columns."""
    return (
        staging_df.unpivot([], list(SPELLING_FIELD_DEFAULTS), "field_name", "raw_value")
        .groupBy("field_name", empty_to_null("raw_value").alias("raw_value"))
        .agg(count("*").alias("row_count"))
        .withColumn("value", trimmed("raw_value"))
        .withColumn("spelling", lower("value"))
        .join(rules_df, ["field_name", "spelling"], "left")
    )


def spelling_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Show each raw spelling's cleaned value and how it was resolved: rule, title case or default."""
    rules_df = read_table(spark, data_dir, SPELLING_RULES)
    field = col("field_name")
    default = coalesce(
        *(when(field == name, value) for name, value in SPELLING_FIELD_DEFAULTS.items())
    )
    return _count_raw_spellings(read_table(spark, data_dir, STAGING), rules_df).select(
        "field_name",
        "raw_value",
        coalesce("canonical", title_case("value"), default).alias("cleaned_value"),
        when(isnull("value"), "default")
        .when(isnull("canonical"), "title_case")
        .otherwise("rule")
        .alias("resolved_by"),
        "row_count",
    )


def suggest_spelling_rules(
    spark: SparkSession, data_dir: DataDir, max_distance: int = 2
) -> DataFrame:
    """List unmatched spellings, each with the canonical value of the closest rule by edit distance.

    Strings within `max_distance` edits differ in length by at most `max_distance`, so each spelling
    is compared only with rules for the same field in that length range.
    """
    rules_df = read_table(spark, data_dir, SPELLING_RULES)
    unmatched_df = (
        _count_raw_spellings(read_table(spark, data_dir, STAGING), rules_df)
        .filter("value IS NOT NULL AND canonical IS NULL")
        .groupBy("field_name", "spelling")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn("size", F.length("spelling"))
    )
    length = F.length("spelling")
    candidates_df = rules_df.select(
        "field_name",
        explode(sequence(length - max_distance, length + max_distance)).alias("size"),
        col("spelling").alias("listed"),
        "canonical",
    )
    best_match_sql = (
        "min(struct(distance, listed, canonical)) FILTER (WHERE distance >= 0)"
    )
    return (
        unmatched_df.join(candidates_df, ["field_name", "size"], "left")
        .withColumn("distance", levenshtein("spelling", "listed", max_distance))
        .groupBy("field_name", "spelling", "row_count")
        .agg(expr(best_match_sql).alias("nearest"))
        .selectExpr(
            "field_name",
            "spelling",
            "row_count",
            "nearest.canonical AS suggestion",
            "nearest.distance AS edit_distance",
        )
    )
