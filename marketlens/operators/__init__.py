"""Reusable DataFrame operators: global ordering, quantiles, rankings, brackets, statistics."""
