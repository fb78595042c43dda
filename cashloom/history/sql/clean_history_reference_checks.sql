SELECT doc_no, count(*) AS line_count, count(*) FILTER (is_iv) AS iv_line_count, count(*) FILTER (is_safe) AS safe_line_count,
       count(*) FILTER (has_customer) AS customer_line_count, count(DISTINCT invoice_subc) AS subc_count, has_bank_account
FROM past_headers JOIN past_lines USING (doc_no)
GROUP BY doc_no, has_bank_account
