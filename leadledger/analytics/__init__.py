"""Analyses beyond the standard reports, computed from cleaned tables and enriched deals.

Unless documented otherwise, each deal row counts as one deal (no deduplication by id), and
results are not rounded.
"""
