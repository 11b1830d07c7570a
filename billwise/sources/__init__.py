"""Getting workbook data in: scanned sheet cells, sheet roles, column aliases, uploads."""
