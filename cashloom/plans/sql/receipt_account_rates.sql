SELECT grp AS input_hdr_group_id, home_currency, coalesce(currency, '') AS account_currency, account_factor, account_factor_date,
       CASE WHEN currency IS NULL THEN 'INVALID_CURRENCY' WHEN currency = home_currency THEN 'SAME'
            WHEN account_factor IS NULL THEN 'NO_RATE' ELSE 'LOOKUP' END AS rate_status
FROM receipts
