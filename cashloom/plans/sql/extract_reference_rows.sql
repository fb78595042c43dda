WITH kept AS (SELECT * FROM invoice_rows WHERE invoice_number <> '' AND invoice_number IN (SELECT invoice_number FROM pays)),
bases AS (SELECT s_curency_base FROM kept WHERE s_curency_base <> '')
SELECT 'account_ar_ap' AS table_name, count(*) AS row_count FROM kept
UNION ALL SELECT 'inv_hdr', count(*) FROM inv_hdr WHERE doc_no IN (SELECT doc_no FROM kept)
UNION ALL SELECT 'banks_accounts', count(*) FROM bank_rows WHERE s_bank_id <> '' AND s_bank_id IN (SELECT s_bank_id FROM pays)
UNION ALL SELECT 'custvend', count(*) FROM customer_rows WHERE s_acctno <> '' AND s_acctno IN (SELECT s_acctno FROM pays)
UNION ALL SELECT 'counterstbl', count(role) FROM counter_rows WHERE s_snapshot_label = 'LIVE'
UNION ALL
SELECT 'tblconv', count(*) FROM rate_rows
WHERE (s_fr_code IN (FROM bases) OR (s_fr_code = 'USD' AND NOT EXISTS (FROM bases)))
  AND s_to_code <> ''
  AND s_to_code IN (SELECT s_curency_conv FROM kept UNION SELECT regexp_replace(upper(s_account_currency), '^RMB$', 'CNY') FROM pays)
