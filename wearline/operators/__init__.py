"""Reusable DataFrame transformations: series, features, splits, metrics, scoring and health."""
