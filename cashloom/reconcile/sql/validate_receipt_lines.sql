SELECT doc_no, s_doc_category AS doc_category, line, header_count, balance_count, c_discount_diff, discount_diff,
       if(errors = '', 'MATCH', 'MISMATCH') AS status, errors
FROM line_checks
