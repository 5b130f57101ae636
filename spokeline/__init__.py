"""Retail activity reporting on Spark.

Reads the eight tables of a bicycle-shop system (customers, orders, order
lines, products, brands, categories, stores and staff) and computes, for a
period, what each customer bought per brand, which products sold for the first
time and where, and each store's headcount, customers and net sales. Results
are DataFrames; the three reports can be written as one XML activity summary.
"""

from spokeline.model import DEFAULT_PERIOD, Period, Tables, as_period

__all__ = ["DEFAULT_PERIOD", "Period", "Tables", "as_period"]
