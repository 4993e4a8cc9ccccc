"""recordloom: consolidate customer data from legacy landing tables on Spark.

The library reads raw file drops of three legacy customer systems (A: fixed-width
lines, B: delimited lines, C: EBCDIC fixed-length records), decodes and types them,
totals each customer's spend, links people across systems by exact name and address,
applies spend and income thresholds with a capped removal of top earners, and builds
one consolidated customer table.  Every step is a DataFrame -> DataFrame function.
"""

from recordloom.layouts import IDENTITY

__all__ = ["IDENTITY"]
