"""basketry: e-commerce analytics on Spark.

Loads a web shop's six tables (users, products, orders, order lines, reviews and a click
stream), audits their quality, and answers the shop's business questions - conversion
funnel, RFM customer segments, category and product performance, monthly cohort
retention, and how review ratings relate to sales and returns - as DataFrame operators
that run unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
