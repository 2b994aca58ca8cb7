"""Named queries: functions of (spark, data_dir) that run one job on a directory of input tables.

Queries that write output use a new directory under `spark.checkpoint.dir`. To choose the output
path, call the underlying job in `careratio.plans` or `careratio.streaming` directly.
"""
