"""Warehouse ETL: source tables, marts, a restartable refresh and incremental loads."""
