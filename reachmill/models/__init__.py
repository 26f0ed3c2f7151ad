"""Boosted-tree ensembles on MLlib: fitting, tuning, scoring and storage."""
