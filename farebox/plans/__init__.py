"""Models and reports built from the raw tables.

Each model is a function from DataFrames to a DataFrame; ``Models`` wires
them together lazily for one raw folder, and every ``run_*`` function takes
``(spark, raw_dir)`` and returns the result DataFrame of one job.
"""
