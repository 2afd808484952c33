"""arrears: receivables and debt-collection analytics on Spark.

From a monthly turnover sheet, a payment export, account attribute sheets and
collection-action sheets, the library builds clean tables, debt and payment
features as of any date, training and scoring panels, expected recovery and
profit per action, a quota-constrained assignment of one action per debtor,
and evaluation reports. Every function maps DataFrames to DataFrames; the
work runs as Spark jobs and scales with the number of accounts.
"""

__all__ = ["schema"]
