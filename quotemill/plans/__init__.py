"""Batch work, one package per subject.

In each package, ``jobs`` holds the entry points that take a session and the folder of landed
tables, and ``sql`` states the same results in DuckDB's SQL for the tests. The other modules turn
DataFrames into DataFrames and know nothing about where their input lies.
"""
