SELECT doc_no, s_doc_category AS doc_category, line_count, categories AS pay_doc_categories,
       applied - sum_amount AS applied_diff, amount - sum_netamount AS amount_diff, discount - sum_discount AS discount_diff,
       c_applied - sum_c_amount AS c_applied_diff, c_amount - sum_c_netamount AS c_amount_diff,
       c_discount - sum_c_discount AS c_discount_diff,
       account_amount::DOUBLE / nullif(amount, 0) AS expected_account_factor,
       c_amount::DOUBLE / nullif(amount, 0) AS expected_curency_factor
FROM header_checks
