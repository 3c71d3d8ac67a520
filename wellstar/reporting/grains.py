"""Grains: the named grouping sets of a report, such as detail, subtotal and grand total."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from wellstar.functions.sql import column_map, literal, literals, is_in
from wellstar.reporting.dimensions import DIMENSIONS


def _name_groupings(groupings: Iterable[Sequence[str]]) -> dict[str, Sequence[str]]:
    return {", ".join(grouping) or "total": grouping for grouping in groupings}


def rollup(*dimensions: str) -> dict[str, Sequence[str]]:
    """Return a grouping set for every prefix of the dimensions, including the grand total."""
    return _name_groupings(
        dimensions[:length] for length in range(len(dimensions), -1, -1)
    )


def cube(*dimensions: str) -> dict[str, Sequence[str]]:
    """Return a grouping set for every combination of the dimensions, including the grand total."""
    lengths = range(len(dimensions), -1, -1)
    return _name_groupings(
        subset for length in lengths for subset in combinations(dimensions, length)
    )


@dataclass(frozen=True)
class Grains:
    """Labels rows for multiple grouping sets so that a single aggregation computes them all.

    A labelled row has a `grain` and a `by_<dimension>` key per dimension, null where the grain
    doesn't use it. The original dimension columns are kept for measures that read other groups.
    """

    groupings: Mapping[str, Sequence[str]]

    @property
    def dimensions(self) -> list[str]:
        return list(
            dict.fromkeys(
                name for grouping in self.groupings.values() for name in grouping
            )
        )

    def keys(self, included_dims: Collection[str] = DIMENSIONS) -> list[str]:
        return [
            "grain",
            *(f"by_{name}" for name in self.dimensions if name in included_dims),
        ]

    def within(self, dimensions: Collection[str]) -> Grains:
        """Return the grains that group by a non-empty subset of `dimensions`."""
        return Grains(
            {
                name: dims
                for name, dims in self.groupings.items()
                if dims and set(dims) <= set(dimensions)
            }
        )

    def totals(self) -> Grains:
        return Grains(
            {
                name: grouping
                for name, grouping in self.groupings.items()
                if not grouping
            }
        )

    def groups_by(self, *dimensions: str) -> str:
        """Return a SQL predicate matching labelled rows whose grain includes all of `dimensions`."""
        grain_names = [
            name
            for name, grouping in self.groupings.items()
            if set(dimensions) <= set(grouping)
        ]
        if len(grain_names) == len(self.groupings):
            return "true"
        return is_in("grain", grain_names) if grain_names else "false"

    def label(
        self, df: DataFrame, included_dims: Collection[str] = DIMENSIONS
    ) -> DataFrame:
        """Replicate each row once per grain and add the group keys for `included_dims`."""
        first_grain, *other_grains = self.groupings
        grain_expr = (
            f"explode(array({literals(self.groupings)}))"
            if other_grains
            else literal(first_grain)
        )
        return self.add_keys(
            df.selectExpr("*", f"{grain_expr} AS grain"), included_dims
        )

    def add_keys(
        self, labelled_df: DataFrame, included_dims: Collection[str]
    ) -> DataFrame:
        key_exprs = {
            f"by_{name}": f"IF({self.groups_by(name)}, {name}, NULL)"
            for name in self.dimensions
            if name in included_dims
        }
        return labelled_df.withColumns(column_map(**key_exprs))
