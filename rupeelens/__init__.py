"""Retail analytics on Spark.

``rupeelens`` turns four raw exports of an online shop (customers, products,
order headers and order lines) into a cleaned star schema and the reports a
retail data team runs on it: revenue trends, product, channel and regional
performance, RFM segments, cohort retention and dashboard datasets.

Every operator is a function from DataFrames to a DataFrame, expressed with
the DataFrame API so that Catalyst and Tungsten plan the work.
"""

from rupeelens.config import AS_OF, CHANNELS

__all__ = ["AS_OF", "CHANNELS"]
