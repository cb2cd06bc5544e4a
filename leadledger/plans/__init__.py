"""Predefined queries. Each takes ``(spark, data_dir)`` and builds one result from the raw exports.

Queries that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory holds reference SQL for most of the queries.
"""
