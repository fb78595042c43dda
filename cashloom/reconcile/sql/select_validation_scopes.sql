SELECT if(s_account_currency = s_curency_conv, 'same', 'cross') AS currency_mode,
       (row_number() OVER (PARTITION BY currency_mode ORDER BY check_date DESC, doc_no DESC))::INT AS place, doc_no, check_date
FROM standard_headers JOIN line_sums USING (doc_no, s_doc_category)
WHERE iv_lines > 0 AND check_date::DATE BETWEEN '2026-01-01' AND '2026-06-30'
  AND account_currency IS NOT NULL AND curency_conv IS NOT NULL
QUALIFY place <= 1000
