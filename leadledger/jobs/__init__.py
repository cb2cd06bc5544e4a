"""Batch jobs that read input folders and write their results.

Each job overwrites only its own tables in the output folder, so an interrupted job can safely be
rerun.
"""
