"""Structured Streaming jobs over tables read as file streams.

Every job runs with a checkpoint in its output folder. Run it again with
the same ``out_dir`` and it resumes from the checkpoint: state and sink
commits are restored, so rows are neither lost nor applied twice.
"""
