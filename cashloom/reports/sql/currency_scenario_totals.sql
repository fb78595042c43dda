SELECT date_trunc('month', check_date)::DATE AS check_month, s_bank_id AS bank_id, s_account_currency AS account_currency,
       s_curency_base AS curency_base,
       CASE WHEN least(s_account_currency, s_curency_conv, s_curency_base) = '' THEN 'UNKNOWN'
            WHEN s_account_currency <> s_curency_conv THEN 'CROSS_CURRENCY'
            WHEN s_curency_conv <> s_curency_base THEN 'INVOICE_CURRENCY' ELSE 'BASE_CURRENCY' END AS scenario,
       count(*) AS header_count, sum(coalesce(account_amount, 0)) AS account_amount, sum(coalesce(amount, 0)) AS amount,
       sum(coalesce(discount, 0)) AS discount
FROM standard_headers WHERE doc_status IS DISTINCT FROM 9 GROUP BY 1, 2, 3, 4, 5
