"""Analytical reports. ``sql/`` contains the DuckDB reference queries that the tests compare against."""
