"""Customer and churn analytics for a retail bank, built on Spark DataFrames.

The package cleans and audits the bank's customer and account tables, merges
the account change feed, and computes churn, segmentation and ranking reports.
Every operator is a lazy ``DataFrame -> DataFrame`` transformation made of
Spark's built-in expressions, so the same code runs on one machine or a cluster.

Layout:

* ``sources``   - table schemas, readers and snapshot writers
* ``functions`` - column expressions: dates, text folding, bands, exact means
* ``operators`` - cleaning, audits, analyses, quantiles, the change feed, models
* ``plans``     - named reports and jobs that read a folder of tables
* ``streaming`` - Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
