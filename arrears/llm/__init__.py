"""Operators for building language-model training data on Spark.

Each module holds one operator with a general interface over any DataFrame, and the job that applies
it to a folder of tables. The rest of the library does not import this package.
"""
