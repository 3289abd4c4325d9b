"""Warehouse jobs: each public job takes (spark, root) where root holds the raw tables."""
