"""Structured Streaming jobs that read Parquet files as they arrive in input directories.

Each job stores its tables and checkpoint in an output directory and resumes from there on restart.
By default it processes all available files and stops; given a trigger interval, it keeps running
and polls for new files at that interval.
"""
