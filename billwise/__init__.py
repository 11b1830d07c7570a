"""billwise: purchase-order to invoice reconciliation on Spark.

Every public function takes and returns Spark DataFrames (or Columns), so a
whole estate of workbooks is reconciled in one distributed job instead of one
order at a time.  See README.md for the map of modules.
"""

__version__ = "0.1.0"
