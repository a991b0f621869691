"""Business-review analytics on Spark.

Builds nested per-business and per-user datasets from raw review-site feeds,
derives flat feature tables, ranks trending businesses, indexes and searches
review text, checks feed quality and keeps results current from streams. All
work is expressed with Spark DataFrames so it scales out with the data.
"""

__version__ = "0.1.0"
