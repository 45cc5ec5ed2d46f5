"""Spark SQL expression builders.

Builders take and return SQL strings, so rules, bands and measures can be declared as constants
before a SparkSession exists, and are evaluated entirely in the JVM.
"""
