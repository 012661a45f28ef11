"""Jobs and reports, organized into one package per domain.

`tables.py` holds a domain's DataFrame transforms. Every job and report is a function of
`(spark, input_dir)`, where `input_dir` holds the raw tables. Jobs also write their results to
`output_dir` if one is given, otherwise to a new directory under `spark.checkpoint.dir`. `sql.py`
provides the DuckDB reference queries that the tests compare results against.
"""
