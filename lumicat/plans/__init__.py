"""Composed jobs. Each ``(spark, root)`` function reads the named tables of one
folder, runs an operator chain and returns a DataFrame; the building blocks
take and return DataFrames so any catalog, transport or file store fits."""
