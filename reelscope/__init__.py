"""Review analytics on Spark.

Turns stored portal pages, review crawls and release catalogs into per-film
rating and sentiment metrics.  Every job is a Spark DataFrame plan: the
tables are read with declared schemas, the work is expressed with Spark's
own expressions, joins and aggregations, and results are written as tables.
"""

__version__ = "0.1.0"
