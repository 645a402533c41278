"""Joins, ranks and percentiles that stay exact and parallel under data skew."""
