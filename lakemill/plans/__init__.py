"""End-to-end pipelines, with one package per subject area.

Each package's ``queries`` module contains the entry points, which take a SparkSession and a directory of Parquet
tables. The other modules contain the underlying transforms and jobs, which take DataFrames and a warehouse.
"""
