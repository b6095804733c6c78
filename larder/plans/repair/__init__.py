"""Repair malformed and missing values so that fewer products have to be dropped."""
