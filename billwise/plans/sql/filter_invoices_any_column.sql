-- filter_invoices_any_column: reference query over the landed tables, for checking the Spark job.
SELECT _book, _row, INVOICE_NUMBER, PO_NUMBER, INVOICE_DATE, INVOICE_AMOUNT, CURRENCY, STATUS FROM (SELECT _book, _row, NULLIF(regexp_replace(INVOICE_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS INVOICE_NUMBER, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS PO_NUMBER, NULLIF(regexp_replace(INVOICE_DATE, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS INVOICE_DATE, NULLIF(regexp_replace(INVOICE_AMOUNT, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS INVOICE_AMOUNT, NULLIF(regexp_replace(CURRENCY, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS CURRENCY, NULLIF(regexp_replace(STATUS, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS STATUS FROM invoice_headers) t
WHERE PO_NUMBER = '4799000001' AND (
  regexp_matches(INVOICE_NUMBER, 'pend', 'i') OR regexp_matches(PO_NUMBER, 'pend', 'i')
  OR regexp_matches(INVOICE_DATE, 'pend', 'i') OR regexp_matches(INVOICE_AMOUNT, 'pend', 'i')
  OR regexp_matches(CURRENCY, 'pend', 'i') OR regexp_matches(STATUS, 'pend', 'i'))
