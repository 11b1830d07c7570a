"""Writing results out as files users open: one CSV or one workbook per key."""
