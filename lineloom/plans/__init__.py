"""Batch jobs: each reads its tables from `data_dir`, applies operators and returns a DataFrame.

Jobs that write tables use named subdirectories of `output_dir`. If `output_dir` is not set, they
use a new directory under the session's `spark.checkpoint.dir`.
"""
