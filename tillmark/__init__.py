"""Retail customer and campaign analytics on Apache Spark.

``sources`` reads and writes tables, ``functions`` holds column expressions, ``operators`` and
``learning`` provide DataFrame transformations, ``plans`` composes them into the warehouse and its
batch jobs, ``streaming`` updates tables incrementally, and ``queries`` exposes named queries.
"""

__version__ = "0.1.0"
