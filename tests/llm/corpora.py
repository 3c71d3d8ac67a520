"""Small corpora for tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PYTHON_OPERATOR_PATTERN = "Python|Pandas|Arrow"

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ke mi lo su té ran vor hin gül".split()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text in which every fourth word is a stop word and full lines end with a full stop."""
    rng = random.Random(seed)

    def generate_word(index: int) -> str:
        word = (
            rng.choice(["the", "of", "and"])
            if index % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        return word + (".\n" if index % 20 == 19 else " ")

    return "".join(map(generate_word, range(num_words))).strip()


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near-duplicate of `text` with `num_edits` words replaced by unique tokens."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


# Covers null and duplicate ids, duplicate rows, texts with few or no words, unusual whitespace
# and a very long text.
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "ÉCOLE école 𝔘nicode line"),
    (905, generate_text(905, 40)),
    (905, generate_text(905, 40)),
    (905, generate_text(906, 40)),
    (None, generate_text(907, 40)),
    (None, None),
    (908, generate_text(908, 60_000)),
]


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str, num_partitions: int = 3
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).repartition(num_partitions)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string", num_partitions)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' internal columns, plus one whose name needs quoting."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in (*names, "row_key", "_input_0", "odd.name")
        ),
    )


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    assert {
        tuple(row) for row in df.select("row_key", "_input_0", "`odd.name`").collect()
    } == {("mine",) * 3}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
