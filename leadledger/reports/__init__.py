"""Standard reports and chart datasets.

Each is a function of cleaned tables; ``deals`` must have passed through ``enrich``. Results contain
typed numeric values rather than formatted strings.
"""
