"""pitwall: a Spark-native motor-racing warehouse.

Raw snapshot tables (circuits, drivers, races, results, laps, pit stops, ...)
are typed in a staging layer, shaped into a star schema of five dimensions and
three facts, and validated with uniqueness, not-null and referential checks.
Every transform is a function from DataFrames to a DataFrame so Catalyst can
plan, prune and push down across the whole chain.
"""

__version__ = "0.1.0"
