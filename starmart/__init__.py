"""starmart: star-schema data marts for order processing, built on Spark.

The library stages operational order extracts (suppliers, products, customers,
categories, employees, shippers, order headers and order lines), builds four
data marts from them (suppliers, products, customers and sales) and answers
business questions over those marts.  Every builder and report is a function
from DataFrames to a DataFrame; nothing is collected to the driver except
small, bounded metadata (bucket offsets, centroids, row counts for a report).

Subpackages:

* ``sources``    table specs, readers with declared schemas, staging.
* ``functions``  column expressions: exact money arithmetic, calendar keys.
* ``operators``  dimensions, facts, surrogate keys, table rules, table writes,
                 approximate aggregates, clustering and forecasting.
* ``plans``      the mart reports and the whole-mart builds.
* ``streaming``  Structured Streaming versions of the loads and aggregates.
"""

__version__ = "0.1.0"
