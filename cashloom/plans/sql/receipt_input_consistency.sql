SELECT grp AS input_hdr_group_id, first_row, payment_count, bank_id, currency AS account_currency, check_date, acctno, note,
       concat_ws(' | ',
                 CASE WHEN banks > 1 THEN 'INCONSISTENT_' WHEN banks = 0 THEN 'MISSING_' END || 'BANK_ID',
                 CASE WHEN currencies > 1 THEN 'INCONSISTENT_' WHEN currencies = 0 THEN 'MISSING_' END || 'ACCOUNT_CURRENCY',
                 CASE WHEN dates > 1 THEN 'INCONSISTENT_' WHEN dates = 0 THEN 'MISSING_' END || 'CHECK_DATE',
                 CASE WHEN accounts > 1 THEN 'INCONSISTENT_' WHEN accounts = 0 THEN 'MISSING_' END || 'ACCTNO_INPUT',
                 CASE WHEN notes > 1 THEN 'INCONSISTENT_NOTE' END) AS errors
FROM receipt_values
