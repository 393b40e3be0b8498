"""Jobs over a catalog folder: each takes ``(spark, folder, **parameters)`` and
returns a DataFrame. A catalog folder holds one Parquet dataset per table
(``<folder>/<table>.parquet``, a file or a folder of part files)."""
