"""Register the star schema tables and views in the Spark catalog for SQL users and BI tools.

Catalog entries persist across sessions, and across applications if backed by a metastore.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, expr, lit

from tillbook.functions.money import total
from tillbook.plans.posting import insert_ignore_transactions
from tillbook.reports.views import CUSTOMER_VIEW, MONTHLY_VIEW
from tillbook.schemas import STAR_TABLES
from tillbook.session import create_literal_df, run_concurrently
from tillbook.sources import files
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import DataDir, fresh_copy, prepend_layer

DATABASE = "bank_reporting"

# Spark SQL definitions of the catalog's reporting views over the published tables.
VIEW_DEFINITIONS = {
    MONTHLY_VIEW: """
        SELECT date_format(month, 'yyyy-MM') AS month, region, category,
               sum(transactions) AS transaction_count,
               CAST(sum(spend) AS DECIMAL(22, 2)) AS total_spend
        FROM (SELECT customer_id, trunc(transaction_date, 'month') AS month, category,
                     count(*) AS transactions, sum(amount) AS spend
              FROM {database}.transactions WHERE transaction_type = 'Debit' AND is_outlier = 0
              GROUP BY ALL)
        JOIN {database}.customers USING (customer_id)
        JOIN {database}.branches USING (branch_code)
        GROUP BY ALL
    """,
    CUSTOMER_VIEW: """
        SELECT customer_id, customer_name, age, gender, city, account_type, total_spend,
               -- Cut after the third place, so that the average is rounded only once.
               CAST(CAST(total_spend * 1000 DIV nullif(amounts, 0) AS DECIMAL(22, 3)) / 1000
                    AS DECIMAL(12, 2)) AS avg_transaction,
               coalesce(transactions, 0) AS num_transactions
        FROM {database}.customers
        LEFT JOIN (SELECT customer_id, sum(amount) AS total_spend, count(amount) AS amounts,
                          count(*) AS transactions
                   FROM {database}.transactions WHERE transaction_type = 'Debit' AND is_outlier = 0
                   GROUP BY ALL) USING (customer_id)
    """,
}

# The SQL expression summed to get the control total of each published table or view.
_AMOUNT_EXPRESSIONS = {
    "branches": "CAST(NULL AS DECIMAL)",
    "customers": "opening_balance",
    "transactions": "amount",
    MONTHLY_VIEW: "total_spend",
    CUSTOMER_VIEW: "total_spend",
}


def publish_tables(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Publish `branches`, `customers`, `transactions` and both reporting views in a database.

    The tables are copied to the output folder, unless they are already located there, and
    registered as external tables, so later writes also appear in the views. A session that has
    already read a table needs `REFRESH TABLE` to see those writes. Returns the published names.
    """
    outputs = OutputFolder(spark, output_dir, "publish_tables")
    if not database.isidentifier():
        raise ValueError(f"{database!r} is no name for a database")
    for name in (f"{database}.{name}" for name in STAR_TABLES):
        # Dropping a managed table would delete its files.
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{name} exists already and wasn't published from a folder"
            )

    copy_tasks = (
        partial(fresh_copy, outputs, data_dir, table) for table in STAR_TABLES.values()
    )
    output_tables = run_concurrently(spark, *copy_tasks)
    database_path = files.qualify_path(spark, f"{outputs.path}/_database")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :home",
        {"home": database_path},
    )
    for name, table in zip(STAR_TABLES, output_tables):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        table_path = files.qualify_path(spark, table.path)
        spark.catalog.createTable(
            f"{database}.{name}",
            table_path,
            "parquet",
            table.schema,
            recursiveFileLookup="true",
        )
    for name, definition in VIEW_DEFINITIONS.items():
        query = definition.format(database=database)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    return create_literal_df(
        spark, [(f"{database}.{name}",) for name in _AMOUNT_EXPRESSIONS], "name string"
    )


def publish_reporting_database(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Publish the star schema, insert the arrivals, and read back each stage from a new session.

    Returns the row count and total amount of the three tables and two views at the "published" and
    "after_insert" stages. The views are not recreated in between. A rerun starts from the inputs.
    """
    output_path = OutputFolder(spark, output_dir, "publish_reporting_database").path
    publish_tables(spark, data_dir, output_path, database)
    published_summaries = _collect_readback_summaries(spark, database, "published")
    insert_ignore_transactions(spark, prepend_layer(output_path, data_dir), output_path)
    spark.catalog.refreshTable(f"{database}.transactions")
    return create_literal_df(
        spark,
        published_summaries
        + _collect_readback_summaries(spark, database, "after_insert"),
        "stage string, object_name string, row_count long, total_amount decimal(22,2)",
    )


def _collect_readback_summaries(
    spark: SparkSession, database: str, stage: str
) -> list[Row]:
    reader_session = spark.newSession()
    summary_dfs = (
        reader_session.table(f"{database}.{name}").agg(
            lit(stage), lit(name), count("*"), total(expr(amount_expr))
        )
        for name, amount_expr in _AMOUNT_EXPRESSIONS.items()
    )
    return reduce(DataFrame.union, summary_dfs).collect()
