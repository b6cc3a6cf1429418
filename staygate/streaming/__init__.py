"""Incremental processing of landed files with Structured Streaming.

Landed files are read as a file stream, one file per micro-batch and in modification-time order,
with progress kept in a checkpoint folder: a restart resumes after the last committed batch and a
file name already processed is never processed again.
"""
