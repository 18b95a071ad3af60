"""orderflow: keyed commerce data (customers, sellers, products, orders) on Spark.

Loads schema-framed topic logs, key#json text files and merchant database
tables; checks records against registered schemas; reduces change logs to
current tables; prices and enriches orders; and runs the same logic as
Structured Streaming jobs.
"""

__all__ = ["schemas"]
