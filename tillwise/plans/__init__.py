"""Entry points: each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Those that write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Where a result can be reproduced exactly, the matching ``*_sql`` module provides a DuckDB reference query, and
the tests compare the two.
"""
