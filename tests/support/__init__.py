"""Test data generators and row-by-row reference implementations of the jobs."""
