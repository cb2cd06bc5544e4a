"""Incrementally update stored tables from deliveries that may be late, out of order or replayed."""
