"""Table definitions for the star schema and its source feeds.

Parquet doesn't enforce keys, so they are declared here and enforced by the load and audit jobs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints. A foreign key has the same name as the parent's key."""

    name: str
    schema: StructType
    key: str | None = None
    parent: Table | None = None
    defaults: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]


def _required(name: str, data_type: DataType = TEXT) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType = TEXT) -> StructField:
    return StructField(name, data_type, nullable=True)


BRANCHES = Table(
    "bank_branches",
    StructType(
        [
            _required("branch_code"),
            _required("branch_name"),
            _required("city"),
            _required("region"),
        ]
    ),
    key="branch_code",
)

CUSTOMERS = Table(
    "bank_customers",
    StructType(
        [
            _required("customer_id"),
            _required("customer_name"),
            _optional("age", IntegerType()),
            _optional("gender"),
            _required("city"),
            _optional("branch_code"),
            _required("account_type"),
            _required("opening_balance", MONEY),
        ]
    ),
    key="customer_id",
    parent=BRANCHES,
    defaults={"opening_balance": 0},
)

TRANSACTIONS = Table(
    "bank_transactions",
    StructType(
        [
            _required("transaction_id"),
            _required("customer_id"),
            _required("customer_name"),
            _required("account_type"),
            _required("transaction_date", DateType()),
            _optional("transaction_time"),
            _optional("transaction_type"),
            _optional("category"),
            _optional("amount", MONEY),
            _optional("balance_after_transaction", MONEY),
            _optional("city"),
            _optional("payment_mode"),
            _optional("status"),
            _required("is_outlier", IntegerType()),
        ]
    ),
    key="transaction_id",
    parent=CUSTOMERS,
    defaults={"is_outlier": 0},
)

# The fact schema plus lineage columns. Rows added by a job record their `origin`: "delivered",
# "cleaned" or "arrived". Rows added by a stream also have an `arrival_id`.
STORED_FACTS = StructType(
    [*TRANSACTIONS.schema, _optional("origin"), _optional("arrival_id", LongType())]
)

# Maximum expected length, in characters, of the fact table's descriptive columns.
TEXT_WIDTHS = {
    "customer_name": 80,
    "account_type": 20,
    "transaction_type": 20,
    "category": 30,
    "city": 40,
    "payment_mode": 20,
    "status": 20,
}

# The raw export: the fact table's columns as strings, before the outlier flag is derived.
STAGING = Table(
    "raw_transactions_staging",
    StructType(
        [_optional(name) for name in TRANSACTIONS.columns if name != "is_outlier"]
    ),
)

# The arrival log: each row is a full version of a transaction, so transaction IDs may repeat.
ARRIVALS = Table(
    "incoming_transactions",
    StructType(
        [
            _required("arrival_id", LongType()),
            _required("received_at", TimestampNTZType()),
        ]
        + [_optional(column.name, column.dataType) for column in TRANSACTIONS.schema]
    ),
    key="arrival_id",
)
ARRIVAL_ORDER = ["received_at", "arrival_id"]

CSV_LINES = Table(
    "csv_lines",
    StructType(
        [
            _required("file_name"),
            _required("line_no", LongType()),
            _required("file_kind"),
            _required("line_text"),
        ]
    ),
)
LINE_KEY = ["file_name", "line_no"]

SPELLING_RULES = Table(
    "spelling_rules",
    StructType(
        [_required("field_name"), _required("spelling"), _required("canonical")]
    ),
)

CATEGORY_RULES = Table(
    "category_rules",
    StructType(
        [
            _required("category"),
            _required("transaction_type"),
            _required("payment_modes", ArrayType(TEXT)),
        ]
    ),
    key="category",
)

# Target table for each kind of CSV file, in dependency order (parents first).
STAR_TABLES = {
    "branches": BRANCHES,
    "customers": CUSTOMERS,
    "transactions": TRANSACTIONS,
}
FILE_KINDS = {**STAR_TABLES, "staging": STAGING}
