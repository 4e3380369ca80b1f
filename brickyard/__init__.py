"""Catalog analytics on Spark: release trends, theme hierarchies, bills of
materials, part usage, collection holdings and data-quality checks over a
catalog of toy construction sets."""
