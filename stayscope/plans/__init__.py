"""Batch jobs. Each takes its input and output locations, runs the operators and logs a report.

A table location is a Parquet path or `table:<name>` for a catalog table. A model location is a saved
coefficient table or a registry, in which case the latest model is used.
"""
