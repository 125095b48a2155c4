"""Runnable jobs: each takes ``(spark, data_dir, **params)`` and returns a DataFrame.

``data_dir`` is the folder holding the lake's input tables as
``<name>.parquet``. Jobs that write keep their output under a fresh folder
inside the shared folder named by ``spark.checkpoint.dir`` and return the
table read back from there.
"""
