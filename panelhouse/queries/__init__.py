"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a landing folder. Queries that write tables create a new store under
``spark.checkpoint.dir``, so they never modify an existing store. Use the jobs in
``panelhouse.plans`` to run the same logic against a store of your choice.
"""
