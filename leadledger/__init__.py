"""Spark jobs for sales and marketing analytics on CRM exports."""

__version__ = "0.1.0"
