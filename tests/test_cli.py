"""Tests for the command-line interface."""

from datetime import date

import pytest
from wellstar.cli import main


def test_missing_input_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    assert main(["ingest_filings", str(tmp_path)]) == 1
    assert "holds no filings.parquet" in caplog.text
