"""Column expressions shared by batch and streaming jobs. All use Spark's built-in functions.

An expression that repeats for every feature is written as one SQL string: that takes a single JVM call,
whereas the equivalent tree of `Column` objects takes hundreds.
"""
