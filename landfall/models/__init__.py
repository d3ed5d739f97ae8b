"""Lightweight, deterministic models fitted to load history using Spark aggregations."""
