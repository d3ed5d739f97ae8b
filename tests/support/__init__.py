"""Test helpers: datasets and pure-Python reference implementations of the jobs."""
