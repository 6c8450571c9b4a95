"""Joins, windows, ranks and quantiles that stay exact and parallel under severe key skew."""
