"""Product offer recommendations based on customer spending patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    posexplode,
)

from tillbook.functions.banking import has_status
from tillbook.operators.clustering import assign_clusters
from tillbook.schemas import CUSTOMERS
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import DataDir, read_spend, read_table

# Maps each offer to the spending categories that indicate interest in it.
OFFERS = {
    "Bill autopay": ["Utilities"],
    "Dining and leisure rewards": ["Dining", "Entertainment"],
    "Fuel surcharge waiver": ["Fuel & Transport"],
    "Grocery cashback": ["Groceries"],
    "Health insurance": ["Healthcare"],
    "Home loan": ["Rent"],
    "Instalment plan": ["Shopping"],
    "Investment advice": ["Investment"],
    "Loan refinancing": ["Loan Payment"],
    "Travel card": ["Travel"],
}
PEER_GROUPS = 8

# Weight of the peer-group prior, as an equivalent number of the customer's own purchases.
PEER_WEIGHT = 20


def _smoothed_shares(counts: list[int]) -> list[float]:
    """Return purchase shares with Laplace (add-one) smoothing, so that no share is zero."""
    return [(count + 1) / (sum(counts) + len(counts)) for count in counts]


def recommend_product_offers(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None, top: int = 3
) -> DataFrame:
    """Write each customer's top-ranked offers to `product_offers`.

    `interest` is the expected share of the customer's purchases that an offer applies to. It
    blends their successful debits with those of their peer group, found by k-means on purchase
    mix, so peers carry more weight when history is short. `lift` is `interest` divided by the
    bank-wide share. Offers are ranked by `interest * lift` to reward both absolute and relative
    relevance. Customers without purchases fall back to the most popular offers.
    """
    count_cols = (
        count_if(col("category").isin(categories)) for categories in OFFERS.values()
    )
    profiles_df = materialize(
        read_spend(spark, data_dir)
        .filter(has_status("Success") & (col("amount") > 0))
        .filter(
            col("category").isin([name for names in OFFERS.values() for name in names])
        )
        .groupBy("customer_id")
        .agg(array(*count_cols).alias("counts"), F.count("*").alias("all_purchases"))
        .withColumn(
            "profile", expr("transform(counts, count -> sqrt(count / all_purchases))")
        )
    )
    clustered_df, _ = assign_clusters(profiles_df, "profile", PEER_GROUPS, "segment")

    sums_sql = ", ".join(f"sum(counts[{index}])" for index in range(len(OFFERS)))
    peer_counts = dict(
        clustered_df.groupBy("segment").agg(expr(f"array({sums_sql})")).collect()
    )
    zeros = [0] * len(OFFERS)
    bank_shares = lit(
        _smoothed_shares([sum(counts) for counts in zip(zeros, *peer_counts.values())])
    )
    peer_shares = lit(
        [
            _smoothed_shares(peer_counts.get(group, zeros))
            for group in range(PEER_GROUPS)
        ]
    )

    # Score and sort offers inside an array to keep one row per customer while ranking.
    interest_sql = (
        f"(coalesce(counts[i], 0) + {PEER_WEIGHT} * share)"
        f" / (coalesce(all_purchases, 0) + {PEER_WEIGHT})"
    )
    ranking_sql = "array_sort(transform(interests, (x, i) -> struct(-x * x / bank[i] AS score, i)))"
    offers_df = (
        read_table(spark, data_dir, CUSTOMERS)
        .join(clustered_df, "customer_id", "left")
        .withColumns(
            {
                "bank": bank_shares,
                "peers": coalesce(get(peer_shares, "segment"), bank_shares),
            }
        )
        .withColumn(
            "interests", expr(f"transform(peers, (share, i) -> {interest_sql})")
        )
        .select(
            "*",
            posexplode(F.slice(expr(f"{ranking_sql}.i"), 1, top)).alias("place", "i"),
        )
        .withColumn("offer", get(lit(list(OFFERS)), "i"))
        .selectExpr(
            "customer_id",
            "place + 1 AS offer_rank",
            "offer",
            "interests[i] AS interest",
            "interests[i] / bank[i] AS lift",
            "coalesce(counts[i], 0) AS own_purchases",
            "CASE WHEN counts[i] > 0 THEN 'own spending' WHEN counts[i] = 0"
            " THEN 'similar customers' ELSE 'popular' END AS basis",
        )
    )
    outputs = OutputFolder(spark, output_dir, "recommend_product_offers")
    return outputs.table("product_offers").replace(offers_df)
