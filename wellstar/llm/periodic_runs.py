"""Detection and removal of periodic word repetition, as found in generated text and scraped lists.

The scan uses online sparse dynamic programming over the diagonals of a text's self-alignment, based on
Wilbur and Lipman, "Rapid similarity searches of nucleic acid and protein data banks" (1983). Each earlier
occurrence of the current word increments the match length at that lag. A lag with no such occurrence
ends, and is emitted immediately as a run if its match is long enough.

Four pruning rules keep the scan sparse without missing any runs, even on a text of one repeated word:

- Every run matches several consecutive words, so occurrences are indexed by the n-gram ending at a word.
- A run's lag matches for at least two periods, so distant occurrences are checked only once per period.
  A lag is tracked once it has matched a full period, and is initialised with its match length so far.
- A lag that only repeats a shorter active lag is skipped, so only minimal periods are reported.
- After a lag fails to match, occurrences are skipped until the words it needed to match recur.

A text of n words therefore takes at most about n log n steps. Texts are scanned independently, without
a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wellstar.functions.sql import column_map
from wellstar.llm.frames import restore_columns, with_text_udf
from wellstar.llm.tasks import diagonals

MIN_WORDS = 6
MIN_REPEATS = 4


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Find periodic runs in `text` and add `n_words`, `runs` (start, length, period) and `collapsed_text`.

    Words are delimited by ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal
    span that repeats at its minimal period and has at least `min_words` words and `min_repeats`
    periods. Runs may overlap or nest, and are sorted by start and then period. `collapsed_text` drops
    everything after the first period of each run and joins the remaining words with single spaces.

    A null or empty text has no runs and collapses to an empty string. Texts are never truncated,
    duplicate rows are preserved, and empty input returns no rows. The added columns overwrite existing
    columns of the same name.
    """
    if min_words < 1 or min_repeats < 3:
        raise ValueError("A run needs a word and at least three periods.")
    thresholds = diagonals.RunThresholds(min_words, min_repeats)

    @arrow_udf(diagonals.RUNS_SCHEMA)
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        return diagonals.find_runs(texts, thresholds)

    output_columns = column_map(
        n_words="found.n_words", runs="found.runs", collapsed_text="found.text"
    )
    return restore_columns(
        with_text_udf(docs, "found", find_runs_udf).withColumns(output_columns),
        docs,
        *output_columns,
    )


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Return the longest run and hashes of the runs and collapsed text for each `find_periodic_runs` row.

    Ties go to the first run listed. The four longest-run columns are null if there are no runs.
    """
    run_lines = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    longest_run = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    return runs_df.selectExpr(
        "doc_id", "runs", "collapsed_text", f"{longest_run} AS longest"
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
        "sha2(collapsed_text, 256) AS collapsed_sha256",
    )
