"""Streaming jobs. Each stores a checkpoint under `output_dir` and resumes from it when rerun.

By default a job processes all available data, stops, and returns its stored result. If `every` is set,
it keeps running and triggers a micro-batch at that interval. `max_files` limits the files per batch.
"""
