"""Predefined queries over a folder of tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist data also take
``output``, the folder to commit to, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
