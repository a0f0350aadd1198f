"""Runnable jobs: each reads the tables of a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` and reads the Parquet tables of that
folder with their declared schemas.  Jobs whose output must also be stored
have a ``write_*`` companion that takes an output path.
"""
