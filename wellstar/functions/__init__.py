"""Scalar expression builders that take and return Spark SQL strings.

They use only built-in functions, so they benefit from Spark's code generation. Strings are used
instead of `Column` objects because they need one JVM call per expression rather than one per operator,
and because they can be declared as module constants before a SparkSession exists.
"""
