"""Every job and report, exposed as a function that takes `(spark, data_dir)` and returns its result.

`data_dir` holds the standard tables as `<name>.parquet`. Job output is written to a new directory under
`spark.checkpoint.dir`; call the job in `plans` or `streaming` directly to choose the output path.

Each module has a companion `<module>_sql.py` with equivalent queries in plain DuckDB SQL. The tests compare the two.
"""
