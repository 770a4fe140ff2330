"""Retail purchase graph on Spark.

Transactions arrive as CSV exports and workbooks; they are cleaned, merged
into a customer-to-product purchase graph kept as three tables (customer
nodes, product variant nodes and BOUGHT edges) and reported on with Spark.
"""

__version__ = "0.1.0"
