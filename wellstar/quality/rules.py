"""Structural validation rules: not-null, uniqueness, accepted values and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from wellstar.functions.sql import literals, aliased_columns, is_in, total
from wellstar.operators.rows import append
from wellstar.operators.skew import anti_join_aggregated

RULE_KEY = ["rule", "table_name", "column_name"]


@dataclass(frozen=True)
class Rule:
    table: str
    column: str

    name: ClassVar[str]

    @property
    def label(self) -> str:
        """The rule's `RULE_KEY` values as SQL literals."""
        return literals([self.name, self.table, self.column])


@dataclass(frozen=True)
class NotNull(Rule):
    name = "not_null"

    @property
    def broken(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class AcceptedValues(Rule):
    values: Sequence[str]

    name = "accepted_values"

    @property
    def broken(self) -> str:
        return f"NOT {is_in(self.column, self.values)}"


@dataclass(frozen=True)
class Unique(Rule):
    name = "unique"


@dataclass(frozen=True)
class References(Rule):
    parent_table: str
    parent_column: str

    name = "relationships"


# These rules are evaluated per row, so one scan of a table checks all of them.
RowRule = NotNull | AcceptedValues


def _row_violations(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    stack_args = ", ".join(
        f"{rule.label}, string({rule.column}), {rule.broken}" for rule in rules
    )
    return (
        df.filter(" OR ".join(rule.broken for rule in rules))
        .selectExpr(
            f"stack({len(rules)}, {stack_args}) AS ({', '.join(RULE_KEY)}, value, broken)"
        )
        .filter("broken")
        .selectExpr(*RULE_KEY, "value", "1L AS row_count")
    )


def _key_violations(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    non_null_keys = (
        tables[rule.table]
        .selectExpr(f"{rule.column} AS value")
        .filter("value IS NOT NULL")
    )
    key_counts = non_null_keys.groupBy("value").count()
    if isinstance(rule, References):
        parent_keys = tables[rule.parent_table].selectExpr(
            f"{rule.parent_column} AS value"
        )
        invalid_keys = anti_join_aggregated(key_counts, parent_keys, "value")
    else:
        invalid_keys = key_counts.filter("count > 1")
    return invalid_keys.selectExpr(
        f"stack(1, {rule.label}) AS ({', '.join(RULE_KEY)})",
        "string(value) AS value",
        "count AS row_count",
    )


def violations(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Return each value that violates a rule, cast to string, with its row count.

    Nulls violate only `NotNull`.
    """
    row_rules_by_table: dict[str, list[RowRule]] = {}
    violation_dfs = []
    for rule in rules:
        if isinstance(rule, RowRule):
            row_rules_by_table.setdefault(rule.table, []).append(rule)
        else:
            violation_dfs.append(_key_violations(tables, rule))
    violation_dfs += [
        _row_violations(tables[table], table_rules)
        for table, table_rules in row_rules_by_table.items()
    ]
    return (
        append(violation_dfs)
        .groupBy(*RULE_KEY, "value")
        .agg(*aliased_columns(row_count="sum(row_count)"))
    )


def count_failures(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Count failures per rule: rows for `NotNull` and `References`, distinct values otherwise."""
    violations_df = violations(tables, rules)
    rule_values = ", ".join(f"({rule.label})" for rule in rules)
    rules_df = violations_df.sparkSession.sql(
        f"VALUES {rule_values} AS rules({', '.join(RULE_KEY)})"
    )
    is_counted_per_row = is_in("rule", [NotNull.name, References.name])
    return (
        append([rules_df, violations_df])
        .groupBy(*RULE_KEY)
        .agg(
            *aliased_columns(
                failures=f"IF({is_counted_per_row}, {total('row_count')}, count(row_count))"
            )
        )
    )
