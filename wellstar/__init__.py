"""Upstream oil and gas analytics on Spark: from raw filings to a validated star schema."""

__version__ = "0.1.0"
