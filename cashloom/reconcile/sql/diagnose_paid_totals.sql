SELECT doc_no, s_doc_category AS doc_category, s_acctno AS acctno, payment_line_count, paid_diff, c_paid_diff, status
FROM balance_checks
