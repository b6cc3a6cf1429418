"""Readers for project tables, landed CSV files, raw feed lines and dimension folders."""
