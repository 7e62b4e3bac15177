"""Reusable DataFrame-to-DataFrame building blocks that stay parallel on skewed data."""
