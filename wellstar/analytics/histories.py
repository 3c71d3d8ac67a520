"""Well history: operator changes, and production starts and stops.

Filing lines are aggregated to well-months first, so each window partition has at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellstar.functions.months import index_to_month_key, month_index
from wellstar.functions.sql import column_map, aliased_columns, sum_columns, total
from wellstar.model.filings import monthly_well_series
from wellstar.model.wells import with_region, with_well_key
from wellstar.operators.gaps import pad_months
from wellstar.periods import MonthSpan

WELL_CHANGE_TYPES = ("new", "restarted", "stopped", "continuing")


def build_operator_periods(marketed: DataFrame) -> DataFrame:
    """Return one row per well and continuous operator period. Months with no filings don't end a period.

    Each month is assigned to the operator that filed the most boe, rounded to four decimals, with ties
    broken by the smallest id. Lines with a null operator are excluded.
    """
    well_months = (
        with_well_key(marketed.filter("operator_id IS NOT NULL"))
        .groupBy("well_key", "date_key", "operator_id")
        .agg(*sum_columns("volume_boe"))
        # All later aggregations and windows are keyed by well, so they need no further shuffle.
        .repartition("well_key")
        .groupBy("well_key", "date_key")
        .agg(
            *aliased_columns(
                operator_id="min_by(operator_id, struct(-round(volume_boe, 4), operator_id))"
            ),
            *sum_columns("volume_boe"),
        )
    )
    window = "OVER (PARTITION BY well_key ORDER BY date_key)"
    periods = (
        well_months.withColumns(
            column_map(
                before=f"lag(operator_id) {window}",
                is_last=f"lead(date_key) {window} IS NULL",
            )
        )
        .withColumns(
            column_map(period_no=f"int(count_if(NOT before <=> operator_id) {window})")
        )
        .groupBy("well_key", "period_no", "operator_id")
    )
    return periods.agg(
        *aliased_columns(
            previous_operator_id="min_by(before, date_key)",
            first_key="min(date_key)",
            last_key="max(date_key)",
            months="int(count(*))",
            production_boe="sum(volume_boe)",
            is_latest="bool_or(is_last)",
        )
    )


def build_change_bridge(
    marketed: DataFrame, register: DataFrame, span: MonthSpan
) -> DataFrame:
    """Break down each region's month-over-month change in boe by well change type.

    Covers every region with filing lines and every month after the first. Each producing month emits
    its own change event, plus a stop event if the next month has no volume, so missing months only
    need to be filled per region rather than per well.
    """
    # Partition idle months separately instead of dropping them, so regions with only idle months still appear.
    window = "OVER (PARTITION BY uwi, volume_boe > 0 ORDER BY month)"
    well_months = (
        with_region(
            monthly_well_series(marketed).withColumnRenamed("well_key", "uwi"), register
        )
        .withColumns(column_map(month=month_index("date_key")))
        .withColumns(
            column_map(
                kind=f"""CASE WHEN volume_boe <= 0 THEN 'idle' WHEN lag(month) {window} IS NULL THEN 'new'
                    WHEN lag(month) {window} < month - 1 THEN 'restarted' ELSE 'continuing' END""",
                earlier_boe=f"lag(volume_boe) {window}",
                stops=f"volume_boe > 0 AND NOT lead(month) {window} <=> month + 1",
            )
        )
    )
    events = well_months.selectExpr(
        "region",
        """stack(2,
            month, kind, IF(kind = 'continuing', earlier_boe, 0D), volume_boe,
            IF(stops, month + 1, NULL), 'stopped', volume_boe, 0D) AS (event_month, event, before, after)""",
    ).filter(f"event_month <= {span.last}")

    metrics = {
        "previous_boe": "sum(before)",
        **{
            f"{change}_boe": total("after - before", f"event = '{change}'")
            for change in WELL_CHANGE_TYPES
        },
        "production_boe": "sum(after)",
        **{
            f"{change}_wells": f"count_if(event = '{change}')"
            for change in WELL_CHANGE_TYPES
        },
    }
    regional = events.groupBy(
        "region", *aliased_columns(date_key=index_to_month_key("event_month"))
    ).agg(*aliased_columns(**metrics))
    padded = pad_months(regional, ["region"], span.first, span.last).fillna(
        0, list(metrics)
    )
    return padded.filter(f"{month_index('date_key')} > {span.first}")
