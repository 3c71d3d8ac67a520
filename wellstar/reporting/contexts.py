"""Evaluation contexts, which define the rows that each type of measure aggregates.

Most measures aggregate only the rows of their own group. Others also need earlier months, other
regions, other wells or adjacent spud months. A context takes the pre-aggregated fact, not yet
filtered by the slicers that any context overrides, and returns rows labelled with their group keys.
Every context preserves the additive columns, so simple sums can be computed from any of them.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from wellstar.functions.months import month_index
from wellstar.functions.sql import column_map, literal, aliased_columns
from wellstar.operators.gaps import pad_months
from wellstar.operators.ranking import dense_rank
from wellstar.periods import to_month_index
from wellstar.reporting.dimensions import (
    CALENDAR_DIMENSIONS,
    DIMENSIONS,
    LINE_DIMENSIONS,
    SPUD_DIMENSIONS,
    derive_dimensions,
)
from wellstar.reporting.grains import Grains
from wellstar.reporting.selection import Selection
from wellstar.star import Star

COHORT_MONTHS = 4


@dataclass(frozen=True)
class ReportRequest:
    """Report parameters shared by all evaluation contexts."""

    star: Star
    grains: Grains
    open_slicers: Selection
    """The slicers that have not been applied to the pre-aggregated fact."""
    additive: Mapping[str, str]
    """Maps each additive column to its aggregate function."""
    spud_anchor: int | None

    def total_by(self, rows: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
        additive_aggs = {
            column: f"{agg_func}({column})"
            for column, agg_func in self.additive.items()
        }
        return rows.groupBy(*keys).agg(*aliased_columns(**additive_aggs, **extra_aggs))

    def peers(self, excluded_dims: Collection[str]) -> str:
        """Build a PARTITION BY clause over all group keys except those of `excluded_dims`."""
        return f"PARTITION BY {', '.join(self.grains.keys(DIMENSIONS.difference(excluded_dims)))}"


@dataclass(frozen=True)
class Context:
    rows: Callable[[DataFrame, ReportRequest], DataFrame]
    reads: frozenset[str] = frozenset()
    """Grouping keys that the pre-aggregated fact must retain, regardless of the report's grain."""
    lifts: frozenset[str] = frozenset()
    """Dimensions whose slicers filter the context's output but not its input."""


def _group_rows(fact: DataFrame, question: ReportRequest) -> DataFrame:
    return question.grains.label(question.open_slicers.apply(fact))


def _well_rows(fact: DataFrame, question: ReportRequest) -> DataFrame:
    """Return each group's rows with a distinct `wells` count that is additive within its grain.

    Each well's first row is flagged in every group of every grain. The flags are summed with the
    additive columns, so only aggregated rows are replicated per grain. Nested grains share one sort.
    """
    grains = question.grains
    line_dims = [name for name in grains.dimensions if name in LINE_DIMENSIONS]
    flag_exprs, flag_by_grain = {}, {}
    for grain, grouping in grains.groupings.items():
        grain_dims = [name for name in line_dims if name in grouping]
        group_keys = ", ".join(["well_key", *grain_dims])
        order_by = ", ".join(dict.fromkeys(["well_key", *grain_dims, *line_dims]))
        flag_by_grain[grain] = "_".join(["first", *grain_dims])
        previous_keys = f"lag(struct({group_keys})) OVER (PARTITION BY well_key ORDER BY {order_by})"
        flag_exprs[flag_by_grain[grain]] = (
            f"int(NOT struct({group_keys}) <=> {previous_keys})"
        )
    flagged_df = question.open_slicers.apply(fact).withColumns(column_map(**flag_exprs))
    totals_df = question.total_by(
        flagged_df, *grains.dimensions, **{flag: f"sum({flag})" for flag in flag_exprs}
    )
    when_clauses = " ".join(
        f"WHEN {literal(grain)} THEN {flag}" for grain, flag in flag_by_grain.items()
    )
    return grains.label(totals_df).withColumns(
        column_map(wells=f"CASE grain {when_clauses} END")
    )


def _monthly_rows(fact: DataFrame, question: ReportRequest) -> DataFrame:
    """Return every selected month of each time series with its trailing window aggregates.

    Calendar slicers and groups only determine where a window ends. Windows use the full history.
    """
    grains, span = question.grains, question.star.span
    series_dims = DIMENSIONS - CALENDAR_DIMENSIONS
    history_df = grains.label(
        question.open_slicers.on(series_dims).apply(fact), series_dims
    )
    monthly_df = question.total_by(history_df, *grains.keys(series_dims), "date_key")
    window_prefix = (
        f"{question.peers(CALENDAR_DIMENSIONS)} ORDER BY date_key ROWS BETWEEN"
    )
    windowed_df = pad_months(
        monthly_df, grains.keys(series_dims), span.first, span.last
    ).withColumns(
        column_map(
            mean_of_3=f"avg(volume_boe) OVER ({window_prefix} 2 PRECEDING AND CURRENT ROW)",
            last_12=f"sum(volume_boe) OVER ({window_prefix} 11 PRECEDING AND CURRENT ROW)",
            prior_12=f"sum(volume_boe) OVER ({window_prefix} 23 PRECEDING AND 12 PRECEDING)",
        )
    )
    filtered_df = question.open_slicers.on(CALENDAR_DIMENSIONS).apply(windowed_df)
    enriched_df = derive_dimensions(
        filtered_df, CALENDAR_DIMENSIONS.intersection(grains.dimensions)
    )
    return grains.add_keys(enriched_df, CALENDAR_DIMENSIONS)


def _regional_rows(fact: DataFrame, question: ReportRequest) -> DataFrame:
    """Return each group's selected regions with the total production across all regions."""
    labelled_df = question.grains.label(
        question.open_slicers.without({"region"}).apply(fact)
    )
    region_totals = question.total_by(
        labelled_df, *question.grains.keys(), "region"
    ).withColumns(
        column_map(
            all_regions_boe=f"sum(volume_boe) OVER ({question.peers({'region'})})"
        )
    )
    return question.open_slicers.on({"region"}).apply(region_totals)


def _ranked_rows(fact: DataFrame, question: ReportRequest) -> DataFrame:
    """Rank all wells in each group by revenue rounded to cents, then keep the selected wells."""
    grains = question.grains
    labelled_df = grains.label(question.open_slicers.without({"uwi"}).apply(fact))
    ranked_df = dense_rank(
        question.total_by(labelled_df, *grains.keys(), "uwi"),
        value="round(revenu_estime_cad, 2)",
        within=grains.keys(DIMENSIONS - {"uwi"}),
        identity="uwi",
        name="place",
    ).withColumns(column_map(well_rank=f"IF({grains.groups_by('uwi')}, place, NULL)"))
    return question.open_slicers.on({"uwi"}).apply(ranked_df)


def _cohort_end(question: ReportRequest) -> Column:
    """Return the month index of the spud anchor, defaulting to December of the latest spud year."""
    if question.spud_anchor is not None:
        return lit(to_month_index(question.spud_anchor))
    return question.star.register.selectExpr("year(max(spud_date)) * 12 + 11").scalar()


def _cohort_rows(fact: DataFrame, question: ReportRequest) -> DataFrame:
    """Return each group's spud months with a `cohort_value` to average.

    For a group that is a single spud month, the cohort window ends in that month. Otherwise it ends
    in December of the group's spud year, or at the spud anchor if not grouped by spud year.
    """
    grains = question.grains
    labelled_df = grains.label(
        question.open_slicers.without(SPUD_DIMENSIONS).apply(fact)
    )
    slicer_dims = sorted(
        question.open_slicers.dimensions & SPUD_DIMENSIONS - {"spud_key"}
    )
    if "spud_date" in (*slicer_dims, *grains.dimensions):
        raise ValueError(
            "Drilling cohorts are monthly: use spud_key or spud_year, not spud_date."
        )

    vintages_df = question.total_by(
        labelled_df, *grains.keys(), "spud_key", *slicer_dims
    ).withColumns(
        column_map(
            vintage=month_index("spud_key"), vintage_mean="cumulative_sum / line_count"
        )
        | {"anchor": _cohort_end(question)}
    )
    lookback_months = COHORT_MONTHS - 1
    is_single_month = f"{grains.groups_by('spud_key')} OR {grains.groups_by('spud_year', 'spud_month')}"
    end_month = f"IF({grains.groups_by('spud_year')}, vintage div 12 * 12 + 11, anchor)"
    cohorts_df = vintages_df.withColumns(
        column_map(
            cohort_value=f"""CASE
                WHEN vintage IS NULL THEN NULL
                WHEN {is_single_month} THEN avg(vintage_mean) OVER (
                    {question.peers(SPUD_DIMENSIONS)} ORDER BY vintage RANGE {lookback_months} PRECEDING)
                WHEN {end_month} - vintage BETWEEN 0 AND {lookback_months} THEN vintage_mean END"""
        )
    )
    return question.open_slicers.on(SPUD_DIMENSIONS).apply(cohorts_df)


GROUP_CONTEXT = Context(_group_rows)
WELL_CONTEXT = Context(_well_rows, reads=frozenset({"well_key"}))
ALL_MONTHS = Context(
    _monthly_rows, reads=frozenset({"date_key"}), lifts=CALENDAR_DIMENSIONS
)
ALL_REGIONS = Context(
    _regional_rows, reads=frozenset({"region"}), lifts=frozenset({"region"})
)
ALL_WELLS = Context(_ranked_rows, reads=frozenset({"uwi"}), lifts=frozenset({"uwi"}))
ALL_VINTAGES = Context(
    _cohort_rows, reads=frozenset({"spud_key"}), lifts=SPUD_DIMENSIONS
)
