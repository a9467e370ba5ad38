"""dealscope: CRM sales-funnel analytics on Spark.

Reads a CRM's deal exports (crawled API pages, flat exports, CSV exports),
normalises them into one typed deal table, and answers where each client stands,
how stage counts compare across date windows, how many leads arrive per day, how
long wins take and how often deals are lost. Every report is a function from
DataFrames to a DataFrame made of Spark's built-in operators.
"""

__version__ = "0.1.0"
