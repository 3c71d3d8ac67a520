"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from wellstar.functions.sql import literal
from wellstar.operators.rows import prevent_filter_pushdown

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

# Distinguishes documents even when ids are null or duplicated. Joins treat nulls in a struct as equal.
ROW_KEY = "named_struct('doc_id', CAST(doc_id AS BIGINT), 'text_hash', xxhash64(text))"

# A row key takes under 128 bytes in a hash table, so this limit keeps the broadcast below 64 MB.
MAX_BROADCAST_KEYS = 500_000


def tokenize(text: str) -> str:
    """Build a SQL expression that splits `text` on ASCII whitespace. Null yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(NON_SPACE + '+')}, 0)"


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in the SQL `body` so it is evaluated once, regardless of optimiser rewrites."""
    return f"transform(array({value}), {name} -> {body})[0]"


def named_struct(**fields: str) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def stash_columns(rows: DataFrame, *required: str) -> DataFrame:
    """Rename all columns to `_input_<index>` and also expose the `required` ones under their own names."""
    column_names = [name.lower() for name in rows.columns]
    if missing := [name for name in required if name not in column_names]:
        raise ValueError(f"The input lacks the columns {missing}.")
    stashed = rows.toDF(*(f"_input_{index}" for index in range(len(column_names))))
    return stashed.selectExpr(
        "*", *(f"_input_{column_names.index(name)} AS {name}" for name in required)
    )


def get_stashed_name(rows: DataFrame, name: str) -> str:
    """Return the temporary name that `stash_columns` assigns to a column."""
    return f"_input_{[column.lower() for column in rows.columns].index(name)}"


def restore_columns(stashed: DataFrame, original: DataFrame, *added: str) -> DataFrame:
    """Restore the stashed columns of `original` and append the `added` ones, replacing any with the same name."""
    restored_columns = [
        col(f"_input_{index}").alias(name)
        for index, name in enumerate(original.columns)
        if name.lower() not in added
    ]
    return stashed.select(*restored_columns, *added)


def with_text_udf(
    rows: DataFrame, name: str, text_udf: Callable[[str], Column]
) -> DataFrame:
    """Stash the input columns and add a column `name` by applying a Python UDF to `text`.

    `text` is evaluated first because Spark fails on a Python UDF whose argument contains nested lambdas.
    """
    return prevent_filter_pushdown(stash_columns(rows, "text"), "text").withColumn(
        name, text_udf("text")
    )


def filter_by_row_keys(
    rows: DataFrame, stored: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose `row_key` is in the materialised table `stored`, or drop them with "left_anti".

    The keys are counted and broadcast if they are within the limit, to avoid shuffling the texts.
    """
    keys = stored.select("row_key")
    return rows.join(
        broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys, "row_key", how
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
