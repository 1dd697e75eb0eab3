"""Incremental jobs that keep results current as input files arrive."""
