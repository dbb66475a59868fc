"""Named jobs. Each takes a Spark session and the folder that holds the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Modules also hold DuckDB SQL that states, over the same input tables
registered as views, what a job returns; the tests compare the two.
"""
