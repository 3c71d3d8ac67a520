"""Streaming table definitions and their micro-batch update logic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wellstar.constants import EMISSION_SCOPE
from wellstar.functions.sql import (
    column_map,
    literal,
    lookup,
    aliased_columns,
    sum_columns,
)
from wellstar.model.emissions import (
    ACTIVITY_GRAIN,
    POOL_KEYS,
    build_emission_ledger,
    compute_operator_pools,
)
from wellstar.model.filings import (
    WELL_MONTH_PRODUCT_KEYS,
    WELL_MONTH_KEYS,
    normalize_filings,
    with_failed_rule,
)
from wellstar.model.prices import with_revenue
from wellstar.model.well_months import unpivot_products, to_well_months
from wellstar.model.wells import with_region
from wellstar.operators.rows import latest_per_key
from wellstar.operators.skew import lookup_join
from wellstar.storage.revisions import Revision
from wellstar.streaming.sinks import Upsert
from wellstar.tables import (
    ARCHIVED_FILINGS,
    EMISSIONS,
    RAW_FILINGS,
    REGISTERED_WELLS,
    REJECTED_ARCHIVES,
    Table,
)

# Maps each validation rule to the label used to quarantine and count its rejected lines.
REJECTION_RULES = {
    "uwi": "no_id",
    "product": "bad_product",
    "activity": "bad_activity",
    "volume": "bad_volume",
}

_LINE_COUNTS = {
    "line_count": "count(*)",
    **{rule: f"count_if(rule = '{rule}')" for rule in REJECTION_RULES.values()},
    "kept": "count_if(rule IS NULL)",
    "undated": "count_if(rule IS NULL AND date_key IS NULL)",
}


def _totals_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*keys).agg(
        *sum_columns(*(column for column in df.columns if column not in keys))
    )


# Append-only tables.
ARCHIVE_LINES = Table("streamed_filings", ARCHIVED_FILINGS.ddl)
BAD_ARCHIVES = Table("streamed_rejected_archives", REJECTED_ARCHIVES.ddl)
QUARANTINE = Table("quarantined_filings", f"{RAW_FILINGS.ddl}, rule string")

# Rows with no volume are filtered on read, but their line counts are retained in case volume arrives later.
VOLUMES = Upsert(
    Table(
        "streamed_volumes",
        "uwi string, date_key int, product_type string, volume_boe double, line_count bigint",
        log="volumes",
    ),
    _totals_by(*WELL_MONTH_PRODUCT_KEYS),
    partition="date_key",
    listed="volume_boe > 0",
)

REGIONAL_VOLUMES = Upsert(
    Table(
        "streamed_regional_volumes",
        "date_key int, region string, product_type string, volume_boe double",
        log="revenue",
    ),
    _totals_by("date_key", "region", "product_type"),
)
REVENUE = Table(
    "streamed_revenue",
    "date_key int, region string, production_boe double, revenu_estime_cad double",
    log="revenue",
)

ACTIVITY = Upsert(
    Table(
        "streamed_activity",
        """operator_id string, uwi string, date_key int, product_type string, activity_type string,
        volume_brut double, volume_boe double""",
        log="emissions",
    ),
    _totals_by(*ACTIVITY_GRAIN),
    partition="date_key",
)
# A row with null `co2_tonnes` is a tombstone: it supersedes earlier rows for its key and is filtered on read.
WELL_EMISSIONS = Upsert(
    Table("streamed_emissions", f"{EMISSIONS.ddl}, revision int", log="emissions"),
    lambda df: latest_per_key(df, WELL_MONTH_KEYS, "revision"),
    partition="date_key",
    listed="co2_tonnes IS NOT NULL",
)

FILE_QUALITY = Upsert(
    Table(
        "streamed_file_quality",
        ", ".join(
            ["file_month string", *(f"{column} bigint" for column in _LINE_COUNTS)]
        ),
        log="file_quality",
    ),
    _totals_by("file_month"),
)

# Deduplicate by well ID, keeping the highest line number regardless of batch order.
WELLS = Upsert(
    Table("streamed_wells", f"{REGISTERED_WELLS.ddl}, line_no bigint", log="wells"),
    lambda df: latest_per_key(df, ["uwi"], "line_no"),
)


def revise_revenue(
    revision: Revision, marketed: DataFrame, register: DataFrame, prices: DataFrame
) -> None:
    """Upsert volumes and recompute revenue. Volumes are stored unpriced so price changes apply retroactively."""
    REGIONAL_VOLUMES.apply(
        revision, unpivot_products(with_region(to_well_months(marketed), register))
    )
    grouped_revenue = with_revenue(REGIONAL_VOLUMES.read(revision), prices).groupBy(
        "date_key", "region"
    )
    totals = grouped_revenue.agg(
        *aliased_columns(production_boe="sum(volume_boe)"),
        *sum_columns("revenu_estime_cad"),
    )
    revision.write(REVENUE, totals, lit("all"))


def revise_emissions(revision: Revision, lines: DataFrame) -> None:
    """Reallocate emissions for every ID with activity in an operator-month affected by the clean `lines`."""
    changed_pools = ACTIVITY.apply(revision, lines).select(*POOL_KEYS).distinct()
    activity = ACTIVITY.read(
        revision, changed_pools.selectExpr("collect_set(string(date_key))").first()[0]
    )
    affected_keys = lookup_join(activity, changed_pools, POOL_KEYS, "left_semi").select(
        *WELL_MONTH_KEYS
    )
    ledger = build_emission_ledger(
        activity.join(affected_keys, WELL_MONTH_KEYS, "left_semi"),
        compute_operator_pools(activity),
    )
    metadata_columns = column_map(
        scope=literal(EMISSION_SCOPE), revision=literal(revision.number)
    )
    WELL_EMISSIONS.apply(revision, ledger.withColumns(metadata_columns))


def validate_lines(raw_filings: DataFrame) -> DataFrame:
    """Return the raw filing lines with their `date_key` and failed validation `rule` (null if valid)."""
    validated_lines = with_failed_rule(normalize_filings(raw_filings))
    return validated_lines.withColumns(
        column_map(rule=lookup("failed_rule", REJECTION_RULES))
    ).selectExpr(*QUARANTINE.columns, "date_key")


def count_lines(validated_lines: DataFrame) -> DataFrame:
    """Aggregate the output of `validate_lines` into `FILE_QUALITY` counts per monthly file."""
    return validated_lines.groupBy("file_month").agg(*aliased_columns(**_LINE_COUNTS))
