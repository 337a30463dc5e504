"""Entry points that run the jobs and reports on the tables in a data folder. Each takes `(spark, data_dir)`.

Queries write any output to a new folder under `spark.checkpoint.dir`. The `_SQL` constants are
independent reference implementations in DuckDB SQL, which the tests compare with the Spark results.
"""
