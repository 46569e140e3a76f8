"""litmill: build topic-specific literature corpora from a regularly updated archive, on Spark.

The package folds baseline and daily file lists into a current manifest,
turns a disorder vocabulary into search queries, runs every query against an
abstract corpus in one distributed job, compacts fetched XML result sets,
plans mirror synchronisation and reports how well each query is covered.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
