"""Reference DuckDB queries that define the expected output of corpus jobs. Not designed to scale."""

from __future__ import annotations

from importlib.resources import files


def _load_sql(job_name: str) -> str:
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")


NEAR_DUPLICATE_COMPONENTS_SQL = _load_sql("near_duplicate_components")
BENCHMARK_OVERLAP_SQL = _load_sql("benchmark_overlap")
TOP_COLLOCATIONS_SQL = _load_sql("top_collocations")
URL_VERDICTS_SQL = _load_sql("url_verdicts")
