"""Summary statistics for each stage's inputs and outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wellstar.constants import (
    EMITTING_ACTIVITIES,
    MIN_CONSERVED_CO2E_SHARE,
    TOTAL_LABEL,
)
from wellstar.functions.months import month_label, month_start
from wellstar.functions.sql import column_map, aliased_columns, sum_columns, total
from wellstar.model.costs import OPEX_TOTAL, UNIT_COST
from wellstar.model.filings import CLEANING_RULES, with_failed_rule
from wellstar.operators.ranking import exact_percentiles
from wellstar.operators.rows import align_by_key

UNIT_COST_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Aggregate expressions that count dropped lines by `failed_rule`, the first cleaning rule they fail.
DROPPED_LINE_COUNTS = {
    f"lost_{rule}": f"count_if(failed_rule = '{rule}')" for rule in CLEANING_RULES
}


def filter_funnel(normalized_filings: DataFrame) -> DataFrame:
    """Count the lines remaining and dropped after each cleaning rule, in a single pass."""
    counts = with_failed_rule(normalized_filings).agg(
        *aliased_columns(lines_read="count(*)", **DROPPED_LINE_COUNTS)
    )
    steps = ["0, 'read', lines_read, 0L"]
    remaining_expr = "lines_read"
    for step_no, (rule, dropped_column) in enumerate(
        zip(CLEANING_RULES, DROPPED_LINE_COUNTS), start=1
    ):
        remaining_expr = f"{remaining_expr} - {dropped_column}"
        steps.append(f"{step_no}, '{rule}', {remaining_expr}, {dropped_column}")
    stack_expr = f"stack({len(steps)}, {', '.join(steps)}) AS (step_no, rule, lines_left, lines_lost)"
    pct_removed_expr = "try_divide(100 * (lines_read - lines_left), lines_read)"
    funnel = counts.selectExpr(stack_expr, "lines_read").withColumns(
        column_map(pct_removed=pct_removed_expr)
    )
    return funnel.drop("lines_read")


def filings_profile(normalized_filings: DataFrame) -> DataFrame:
    """Return a one-row profile. Raw and negative counts cover all lines; other metrics cover clean lines."""

    def value_if_clean(column: str) -> str:
        return f"IF(is_clean, {column}, NULL)"

    lines = with_failed_rule(normalized_filings).withColumns(
        column_map(is_clean="failed_rule IS NULL")
    )
    return lines.agg(
        *aliased_columns(
            raw_lines="count(*)",
            negative_lines="count_if(volume_brut < 0)",
            clean_lines="count_if(is_clean)",
            first_date=month_start(f"min({value_if_clean('date_key')})"),
            last_date=month_start(f"max({value_if_clean('date_key')})"),
            months=f"count(DISTINCT {value_if_clean('date_key')})",
            ids=f"count(DISTINCT {value_if_clean('uwi')})",
            operators=f"count(DISTINCT {value_if_clean('operator_id')})",
            null_dates="count_if(is_clean AND date_key IS NULL)",
            null_operators="count_if(is_clean AND operator_id IS NULL)",
        )
    )


def _with_rank(df: DataFrame, volume_column: str, name: str) -> DataFrame:
    """Rank a small DataFrame by volume, then `name`. Rounding makes ties independent of summation order."""
    return df.withColumns(
        column_map(
            place=f"row_number() OVER (ORDER BY round({volume_column}, 4) DESC, {name})"
        )
    )


def product_recap(filings: DataFrame) -> DataFrame:
    """Return line counts and volumes per product across all activities, ranked by boe."""
    product_totals = filings.groupBy("product_type").agg(
        *aliased_columns(line_count="count(*)"),
        *sum_columns("volume_brut", "volume_boe"),
    )
    return _with_rank(product_totals, "volume_boe", "product_type")


def top_operators(filings: DataFrame, k: int) -> DataFrame:
    """Return the top `k` filing operators by production."""
    operator_totals = (
        filings.filter("activity_type = 'PROD' AND operator_id IS NOT NULL")
        .groupBy("operator_id")
        .agg(*aliased_columns(production_boe="sum(volume_boe)"))
    )
    top_k = operator_totals.orderBy(
        expr("round(production_boe, 4)").desc(), "operator_id"
    ).limit(k)
    return _with_rank(top_k, "production_boe", "operator_id")


def _with_total_row(
    profile: DataFrame, group_column: str, count_column: str
) -> DataFrame:
    """Ensure the profile has a total row, with a count of 0 if the input was empty."""
    default_total = profile.sparkSession.sql(
        f"SELECT '{TOTAL_LABEL}' AS {group_column}, 0L AS {count_column}"
    )
    return align_by_key([profile, default_total], [group_column])


def wells_profile(register: DataFrame) -> DataFrame:
    """Return well counts, fill rates, and date and coordinate ranges, per region and for 'ALL'."""
    fill_rate_columns = {
        "operator_pct": "operator_name",
        "field_pct": "field",
        "status_pct": "status",
        "spud_pct": "spud_date",
    }
    profile = register.rollup("region").agg(
        *aliased_columns(
            wells="count(*)",
            **{
                name: f"100 * count({column}) / count(*)"
                for name, column in fill_rate_columns.items()
            },
            first_spud="min(spud_date)",
            last_spud="max(spud_date)",
            min_latitude="min(latitude)",
            max_latitude="max(latitude)",
            min_longitude="min(longitude)",
            max_longitude="max(longitude)",
        )
    )
    return _with_total_row(profile.fillna(TOTAL_LABEL, "region"), "region", "wells")


def prices_profile(prices: DataFrame) -> DataFrame:
    """Summarise the crude differential and gas price in one row, listing months with an imputed gas price."""
    statistics = {
        f"{name}_{statistic}": f"{statistic}({value})"
        for name, value in {"spread": "wti_usd - wcs_usd", "gas": "gaz_cad_gj"}.items()
        for statistic in ("mean", "min", "max")
    }
    imputed_months = (
        f"collect_list(IF(gaz_prix_reporte, {month_label('date_key')}, NULL))"
    )
    return prices.agg(
        *aliased_columns(
            months="count(*)",
            **statistics,
            carried_months=f"concat_ws(', ', sort_array({imputed_months}))",
        )
    )


def unit_cost_distribution(costed_volumes: DataFrame) -> DataFrame:
    """Return exact percentiles and the weighted mean of cost per boe, per product and for 'ALL'."""
    # Round off floating-point error from summation order: shuffle keys must be deterministic across retries.
    unit_cost = f"rint({UNIT_COST} * 1e10) / 1e10"
    histogram = costed_volumes.groupBy(
        "product_type", *aliased_columns(unit_cost=unit_cost)
    ).agg(
        *aliased_columns(row_count="count(*)", opex=f"sum({OPEX_TOTAL})"),
        *sum_columns("volume_boe"),
    )
    histogram_with_total = histogram.withColumns(
        column_map(product_type=f"explode(array(product_type, '{TOTAL_LABEL}'))")
    )
    percentiles = exact_percentiles(
        histogram_with_total,
        "product_type",
        "unit_cost",
        "row_count",
        UNIT_COST_PERCENTILES,
    )
    return _with_total_row(percentiles, "product_type", "row_count").selectExpr(
        "product_type",
        "row_count",
        *UNIT_COST_PERCENTILES,
        "opex / volume_boe AS weighted_opex_per_boe",
    )


def emissions_summary(pools: DataFrame, emissions: DataFrame) -> DataFrame:
    """Summarise declared emissions and their allocation in one row, checking that the total is preserved."""
    pathway_exprs = ", ".join(
        f"IF(sum({activity.lower()}_lines) > 0, '{activity}', NULL)"
        for activity in sorted(EMITTING_ACTIVITIES)
    )
    declared = pools.agg(
        *aliased_columns(
            pathways=f"concat_ws(', ', {pathway_exprs})",
            facility_share="try_divide(sum(facility_m3), sum(declared_m3))",
            declared_co2eq="sum(declared_co2eq)",
            operated_boe=total("pool_boe", where="operator_id IS NOT NULL"),
        )
    )
    mass_sums = sum_columns(
        "co2_tonnes", "ch4_tonnes", "co2eq_total", "co2eq_hors_puits"
    )
    allocated = emissions.agg(
        *aliased_columns(emitting_ids="count(DISTINCT uwi)"), *mass_sums
    )
    return align_by_key([declared, allocated]).selectExpr(
        "pathways",
        "facility_share",
        "emitting_ids",
        "co2_tonnes / 1e6 AS co2_mt",
        "ch4_tonnes / 1e6 AS ch4_mt",
        "co2eq_total / 1e6 AS co2eq_mt",
        "co2eq_hors_puits / 1e6 AS unplaced_mt",
        "try_divide(co2eq_total, operated_boe) AS co2eq_per_boe",
        "try_divide(co2eq_total, declared_co2eq) AS conserved",
        f"(conserved < {MIN_CONSERVED_CO2E_SHARE}) IS TRUE AS warn",
    )
