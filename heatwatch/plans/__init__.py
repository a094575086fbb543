"""End-to-end jobs: each reads the stored tables of a data folder and returns its result.

Every job has the signature (spark, data_dir) -> DataFrame, so a scheduler or notebook can run
any of them by name; the operators they compose live in heatwatch.operators.
"""
