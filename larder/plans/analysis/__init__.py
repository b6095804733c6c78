"""Analytical reports on the product catalog."""
