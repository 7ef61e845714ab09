"""Small corpora for tests. All texts, languages and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, to_tuples
from tillbook.catalog import Job, get_reference_sql
from tillbook.session import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "north": "ka ki ku sa shi su ta chi to na ni no ma mi ya".split(),
    "south": "bra vel lo que mon dor pre gli zza rè ché fio".split(),
    "east": "жи ра но сто ле ва ду мы пре зна ко".split(),
}

# Edge cases that tokenizers, splitters and parsers often mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r ",
    "one",
    "  padded  twice  ",
    "line\nbreak\r\n\nand\x0bmore\x0c",
    "no\u00a0break\u2003 em\u2028 line\u0085 next\u3000 wide \u1680 \x1c \x1f end",
    "ÀÉÎ İstanbul ΟΔΟΣ. Straße, ǅ e\u0301 \u0301",
    "it's we'll 'S they'd've ' 's a.'s b,'t",
    "日本語のテキスト 🙂👩\u200d👩\u200d👧 ٣٤٥ ½ 12345",
    "nul\x00byte \ufffd \ufeff",
    "a  <|endoftext|>  b<|endoftext|><|endoftext|>. <|ENDOFTEXT|> <|startoftext|> <|endoftext",
    "Stop!!! now### a$$$ b,,, c... d?!e;f:g",
    "x" * 5000,
]


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(
    rng: random.Random, num_sentences: int, language: str = "north"
) -> str:
    def generate_sentence() -> str:
        return " ".join(words(rng, rng.randint(4, 12), language)).capitalize() + "."

    return " ".join(generate_sentence() for _ in range(num_sentences))


def generate_low_quality_text(rng: random.Random) -> str:
    base_words = words(rng, rng.randint(40, 120))
    return rng.choice(
        [
            " ".join(word.upper() + "!!" for word in base_words),
            " ".join(word + rng.choice("#$%") * 3 for word in base_words),
            " | ".join(base_words),
            " ".join([base_words[0]] * len(base_words)),
        ]
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to two partitions."""
    return create_literal_df(spark, rows, schema).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal column names."""
    names = "row key count size node digest score kept identity host bucket length offset _salt"
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in names.split()))


def create_corpus_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for name in ("documents", "pages"):
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn


def assert_equals_table(result_df: DataFrame, expected: pa.Table) -> None:
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def assert_query_matches_sql(spark: SparkSession, query: Job, data_dir: str) -> None:
    expected = (
        create_corpus_database(data_dir).sql(get_reference_sql(query)).to_arrow_table()
    )
    assert_equals_table(query(spark, data_dir), expected)
