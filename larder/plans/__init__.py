"""Jobs and reports for the product catalog.

Each has two forms: a transformation that takes DataFrames, and an entry point that takes
``(spark, data_dir)`` and runs the transformation on the tables in a data directory.
"""
