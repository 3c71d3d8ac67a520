"""Evaluate measures by dimensions.

The fact is pre-aggregated to the coarsest grain the request allows before joining the well
dimension. Subtotals and totals are recomputed from that result, never summed from detail rows.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from wellstar.functions.sql import column_map, aliased_columns
from wellstar.model.wells import REGION_OR_UNREGISTERED, with_well_key
from wellstar.operators.rows import append, align_by_key
from wellstar.reporting.contexts import (
    ALL_MONTHS,
    GROUP_CONTEXT,
    Context,
    ReportRequest,
)
from wellstar.reporting.dimensions import (
    CALENDAR_DIMENSIONS,
    LINE_DIMENSIONS,
    WELL_DIMENSIONS,
    derive_dimensions,
    require_dimensions,
)
from wellstar.reporting.grains import Grains
from wellstar.reporting.measures import (
    ADDITIVES,
    Aggregate,
    Count,
    Formula,
    WellCount,
    resolve_dependencies,
)
from wellstar.reporting.selection import EVERYTHING, Selection
from wellstar.star import Star
from wellstar.storage.scratch import materialize


def evaluate(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str] | Mapping[str, Sequence[str]] = (),
    selection: Selection = EVERYTHING,
    spud_anchor: int | None = None,
) -> DataFrame:
    """Return one row per group, with the dimension columns followed by the measure columns.

    `by` is a list of dimensions or a mapping of named grouping sets (see `rollup` and `cube`). With
    a mapping, a leading `grain` column names each row's grouping set, and unused dimensions are null.
    `spud_anchor` (YYYYMM) is the last month of the drilling cohort for `cohort_rolling_avg`.

    A group is returned if it has fact rows, and the grand total is returned even without any. Trend
    measures also include months with no fact rows; well counts include both months and wells with none.
    """
    grains = Grains(by if isinstance(by, Mapping) else {"only": by})
    require_dimensions(grains.dimensions)
    required_measures = resolve_dependencies(measures)
    aggregates = {
        name: m for name, m in required_measures.items() if isinstance(m, Aggregate)
    }
    well_counts = {
        name: m for name, m in required_measures.items() if isinstance(m, WellCount)
    }

    if well_counts:
        star.reuse("register")
    df = _aggregate(star, aggregates, grains, selection, spud_anchor, bool(well_counts))
    if well_counts:
        df = _count_wells(df, star, well_counts, grains, selection)
    count_exprs = {
        name: f"coalesce({name}, 0)"
        for name, m in required_measures.items()
        if isinstance(m, Count | WellCount)
    }
    formula_exprs = {
        name: m.sql for name, m in required_measures.items() if isinstance(m, Formula)
    }
    df = df.withColumns(column_map(**count_exprs)).withColumns(
        column_map(**formula_exprs)
    )

    grain_columns = ["grain"] if isinstance(by, Mapping) else []
    return df.selectExpr(
        *grain_columns, *(f"by_{dim} AS {dim}" for dim in grains.dimensions), *measures
    )


def _aggregate(
    star: Star,
    aggregates: Mapping[str, Aggregate],
    grains: Grains,
    selection: Selection,
    spud_anchor: int | None,
    has_well_counts: bool,
) -> DataFrame:
    """Compute each context's aggregates from one pre-aggregated fact and merge them by group key."""
    aggs_by_context = _group_by_context(aggregates)
    overridden_dims = {
        dimension for context in aggs_by_context for dimension in context.lifts
    }
    additives = [
        "line_count",
        *(name for m in aggregates.values() for name in m.additives),
    ]
    agg_funcs = {name: ADDITIVES[name].combine for name in additives}
    request = ReportRequest(
        star, grains, selection.on(overridden_dims), agg_funcs, spud_anchor
    )

    common_keys = {*grains.dimensions, *request.open_slicers.dimensions}
    fact_keys = common_keys.union(*(context.reads for context in aggs_by_context))
    fact = _pre_aggregate(request, fact_keys, selection.without(overridden_dims))
    if len(aggs_by_context) > 1:
        fact = materialize(fact, "report")

    def aggregate_for_context(context: Context) -> DataFrame:
        keys = common_keys | context.reads
        return fact if keys == fact_keys else request.total_by(fact, *sorted(keys))

    empty_groups = _empty_groups(
        star,
        grains,
        selection,
        months=has_well_counts or ALL_MONTHS in aggs_by_context,
        wells=has_well_counts,
    )
    results = [
        append([context.rows(aggregate_for_context(context), request), *empty_groups])
        .groupBy(*grains.keys())
        .agg(*aliased_columns(**agg_exprs))
        for context, agg_exprs in aggs_by_context.items()
    ]
    return align_by_key(results, grains.keys())


def _group_by_context(
    aggregates: Mapping[str, Aggregate],
) -> dict[Context, dict[str, str]]:
    """Group aggregates by context. Those without one use the first context to avoid an extra pass."""
    default_context = next(
        (m.context for m in aggregates.values() if m.context), GROUP_CONTEXT
    )
    # The aggregation produces the groups, so it needs an expression even if none was requested.
    aggs_by_context = {default_context: {"lines_seen": "sum(line_count)"}}
    for name, measure in aggregates.items():
        aggs_by_context.setdefault(measure.context or default_context, {})[
            name
        ] = measure.sql
    return aggs_by_context


def _pre_aggregate(
    request: ReportRequest, keys: Collection[str], selection: Selection
) -> DataFrame:
    """Aggregate the filtered production fact by `keys`. A well's UWI variants may remain separate rows."""
    star = request.star
    additives = {name: ADDITIVES[name] for name in request.additive}
    line_keys = sorted(LINE_DIMENSIONS.intersection(keys))
    well_dims = WELL_DIMENSIONS.intersection([*keys, *selection.dimensions])

    fact = star.production(*(additive.fact_column for additive in additives.values()))
    additive_exprs = {
        name: additive.per_row or additive.fact_column
        for name, additive in additives.items()
    }
    filtered_df = selection.on(LINE_DIMENSIONS).apply(fact)
    df = derive_dimensions(filtered_df, line_keys).withColumns(
        column_map(**additive_exprs)
    )
    if not well_dims:
        return request.total_by(with_well_key(df), *sorted(keys))

    # Unregistered wells have only a UWI, so the register is sufficient unless `uwi` is needed.
    wells = star.wells if "uwi" in well_dims else star.register
    enriched_df = (
        with_well_key(request.total_by(df, "uwi", *line_keys))
        .drop("uwi")
        .join(with_well_key(wells), "well_key", "left")
        .withColumns(column_map(region=REGION_OR_UNREGISTERED))
    )
    df = selection.on(WELL_DIMENSIONS).apply(derive_dimensions(enriched_df, well_dims))
    if "well_key" in keys or "uwi" in keys:
        return df.selectExpr(*sorted(keys), *additives)
    return request.total_by(df, *sorted(keys))


def _empty_groups(
    star: Star, grains: Grains, selection: Selection, months: bool, wells: bool
) -> list[DataFrame]:
    """Build key-only placeholder rows so that groups with no fact rows still appear."""
    placeholder_dfs = []
    if (total_grains := grains.totals()).groupings:
        placeholder_dfs.append(
            total_grains.label(star.spark.range(1, numPartitions=1)).select("grain")
        )
    if months and (calendar_grains := grains.within(CALENDAR_DIMENSIONS)).groupings:
        members_df = selection.on(CALENDAR_DIMENSIONS).apply(star.dates)
        placeholder_dfs.append(
            calendar_grains.label(members_df).select(*calendar_grains.keys())
        )
    if wells and (well_grains := grains.within(WELL_DIMENSIONS)).groupings:
        members_df = selection.on(WELL_DIMENSIONS).apply(star.register)
        members_df = derive_dimensions(members_df, well_grains.dimensions)
        placeholder_dfs.append(
            well_grains.label(members_df).select(*well_grains.keys())
        )
    return placeholder_dfs


def _count_wells(
    df: DataFrame,
    star: Star,
    measures: Mapping[str, WellCount],
    grains: Grains,
    selection: Selection,
) -> DataFrame:
    """Add well counts, filtered and grouped only by well attributes other than status."""
    well_dims = WELL_DIMENSIONS - {"status"}
    wells = derive_dimensions(selection.on(well_dims).apply(star.register), well_dims)
    # Use a struct as a null-safe join key, since null struct fields compare equal.
    join_key = column_map(well_group=f"struct({', '.join(grains.keys(well_dims))})")
    counts_df = (
        grains.label(wells, well_dims)
        .withColumns(join_key)
        .groupBy("well_group")
        .agg(
            *aliased_columns(
                **{
                    name: f"count_if(status = '{m.status}')"
                    for name, m in measures.items()
                }
            )
        )
    )
    return df.withColumns(join_key).join(counts_df, "well_group", "left")
