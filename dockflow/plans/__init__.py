"""Named jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the export tables as ``<name>.parquet``.
"""
