"""Broker-commission data processing on Spark.

The package turns the landing files and system tables of an insurance broker
commission platform (policies, bonds, premium receipts, service commissions,
transactions, credits and payments) into the data products the business runs
on: typed histories, an effective-dated portfolio, corrections, invoices,
settlement statements, accounting entries, a fixed-width statistical feed and
access-scoped searches.

Every job is a function of DataFrames to a DataFrame built from Spark's
built-in operators, so Catalyst prunes, pushes down and plans the work.
"""

__version__ = "0.1.0"
