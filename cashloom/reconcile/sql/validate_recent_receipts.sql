WITH receipts_checked AS (SELECT * FROM header_checks WHERE s_doc_type = 'AR' AND s_doc_category = 'R2'),
taken AS (SELECT doc_no FROM receipts_checked WHERE iv_lines > 0 ORDER BY check_date DESC NULLS LAST, doc_no DESC LIMIT 1000),
invoice_counts AS (
    SELECT l.doc_no, count(DISTINCT row_id) AS invoice_count
    FROM line_text l JOIN invoice_rows i ON i.doc_no = l.pay_doc_no
    WHERE l.s_doc_category = 'R2' AND s_pay_doc_category = 'IV' GROUP BY l.doc_no
)
SELECT doc_no, check_date, iv_lines AS iv_line_count, coalesce(invoice_count, 0) AS invoice_count, status
FROM receipts_checked SEMI JOIN taken USING (doc_no) LEFT JOIN invoice_counts USING (doc_no)
