"""Streaming jobs that update tables as input files arrive, without dropping late data."""
