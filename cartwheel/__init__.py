"""cartwheel: online-shop event analytics on Spark.

Landing files of JSON shop events go in; typed staging tables, order and customer
facts, reporting tables, order history, bulk lookups and data-quality reports come
out. Every operator is a plain function from DataFrames to a DataFrame, so jobs
compose into one Catalyst plan per output table.
"""

__all__ = ["session"]
