"""Operators over DataFrames: keyed aggregates, ordering, graphs and ML stages."""
