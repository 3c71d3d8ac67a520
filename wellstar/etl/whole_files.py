"""Tables of cleaned filings, loaded by overwriting one partition per delivered monthly file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from wellstar.etl.deliveries import FILED_LINES_DDL, from_files, month_contents
from wellstar.functions.sql import column_map, aliased_columns, total
from wellstar.model.filings import clean_filings
from wellstar.operators.layout import repartition_and_group, repartition_by_group_size
from wellstar.operators.rows import append
from wellstar.periods import MonthSpan
from wellstar.sources.archives import select_month_window
from wellstar.storage.revisions import Revision
from wellstar.storage.warehouse import Warehouse
from wellstar.tables import Table

log = logging.getLogger(__name__)

WINDOW_FILINGS = Table("window_filings", FILED_LINES_DDL, log="window")
AMENDED_FILINGS = Table("amended_filings", FILED_LINES_DDL, log="amendments")

# Change log: `change` is the number of copies of a row that a delivery inserted (> 0) or deleted (< 0).
FILING_CHANGES = Table(
    "filing_changes",
    f"delivery int, {FILED_LINES_DDL}, change bigint",
    log="amendments",
)


def _load_changed_files(
    revision: Revision, table: Table, raw_df: DataFrame
) -> dict[str, bool]:
    """Write the files whose digest is new or changed. Return whether each delivered file was written."""
    stored_digests = revision.notes.setdefault("files", {})
    delivered_digests, sizes = month_contents(raw_df)
    changed_months = [
        month
        for month, digest in delivered_digests.items()
        if stored_digests.get(month) != digest
    ]
    if changed_months:
        filings_df = table.project(clean_filings(from_files(raw_df, changed_months)))
        filings_df = repartition_by_group_size(
            filings_df, "file_month", {month: sizes[month] for month in changed_months}
        )
        revision.write(
            table, filings_df, col("file_month"), changed_months, rebalance=False
        )
    stored_digests.update(delivered_digests)
    return {month: month in changed_months for month in sorted(delivered_digests)}


def refresh_rolling_window(
    warehouse: Warehouse, raw_df: DataFrame, window: MonthSpan
) -> DataFrame:
    """Refresh and return the table of cleaned filings for the files in `window`.

    Only new and amended files are written. Expired months are dropped, so later reads do not see them.
    """
    revision = warehouse.revise(WINDOW_FILINGS)
    loaded_by_month = _load_changed_files(
        revision, WINDOW_FILINGS, select_month_window(raw_df, window)
    )
    expired_months = sorted(revision.notes["files"].keys() - window.labels())
    revision.drop(WINDOW_FILINGS, expired_months)
    for month in expired_months:
        del revision.notes["files"][month]
    revision.commit()
    log.info(
        "Loaded the files %s and dropped %s.",
        list(filter(loaded_by_month.get, loaded_by_month)),
        expired_months,
    )
    return revision.read(WINDOW_FILINGS)


def apply_amendments(
    warehouse: Warehouse, raw_df: DataFrame
) -> tuple[int, dict[str, str]]:
    """Load a delivery of complete files and record the inserted and deleted cleaned rows in the change log.

    Returns the delivery's number in the change log and each file's status: "new", "amended" or
    "unchanged". Stored files missing from the delivery are retained. The table and the change log
    are committed atomically.
    """
    revision = warehouse.revise(AMENDED_FILINGS)
    base_revision = warehouse.revise(AMENDED_FILINGS)
    loaded_by_month = _load_changed_files(revision, AMENDED_FILINGS, raw_df)
    if changed_months := list(filter(loaded_by_month.get, loaded_by_month)):
        signed_dfs = [
            snapshot.read(AMENDED_FILINGS, changed_months).withColumn("sign", lit(sign))
            for snapshot, sign in [(base_revision, -1), (revision, 1)]
        ]
        size = base_revision.size(AMENDED_FILINGS, changed_months) + revision.size(
            AMENDED_FILINGS, changed_months
        )
        grouped_rows = repartition_and_group(
            append(signed_dfs), size, *AMENDED_FILINGS.columns
        )
        changes_df = grouped_rows.agg(*aliased_columns(change="sum(sign)"))
        changes_df = changes_df.filter("change <> 0").withColumn(
            "delivery", lit(revision.number)
        )
        revision.write(FILING_CHANGES, changes_df, col("delivery"), rebalance=False)
    revision.commit()

    change_log_df = revision.read(FILING_CHANGES, [revision.number])
    amended_months = change_log_df.agg(collect_set("file_month")).first()[0]
    previous_digests = base_revision.notes.get("files", {})
    statuses = {
        month: (
            "new"
            if month not in previous_digests
            else "amended" if month in amended_months else "unchanged"
        )
        for month in loaded_by_month
    }
    for month, status in statuses.items():
        log.info("Delivery %d: file %s is %s.", revision.number, month, status)
    return revision.number, statuses


def summarise_amendments(warehouse: Warehouse, last_delivery: int) -> DataFrame:
    """Summarise row counts and boe before and after the last delivery, per file and operator."""
    revision = warehouse.revise(AMENDED_FILINGS)
    stored_df = revision.read(AMENDED_FILINGS).withColumns(column_map(stored="1"))
    changes_df = revision.read(FILING_CHANGES, [last_delivery])
    size = revision.size(AMENDED_FILINGS) + revision.size(
        FILING_CHANGES, [last_delivery]
    )
    group_keys = ["file_month", "operator_id"]
    # Count rows per volume first, so that inserted rows cancel out without floating-point error.
    counts_df = repartition_and_group(
        append([stored_df, changes_df]), size, *group_keys, "volume_boe"
    ).agg(
        *aliased_columns(
            after="count(stored)",
            added=total("change", "change > 0"),
            removed=total("-change", "change < 0"),
        )
    )
    return counts_df.groupBy(*group_keys).agg(
        *aliased_columns(
            lines_kept="sum(after - added)",
            lines_added="sum(added)",
            lines_removed="sum(removed)",
        ),
        *aliased_columns(
            boe_before="sum((after - added + removed) * volume_boe)",
            boe_after="sum(after * volume_boe)",
        ),
    )
