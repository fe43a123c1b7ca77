"""Named jobs over the landed tables: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is the folder holding the landed tables as ``<name>.parquet``.
"""
