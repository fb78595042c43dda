SELECT file_id, line_no, input_hdr_group_id, bank_id,
       regexp_replace(upper(account_currency), '^RMB$', 'CNY') AS account_currency,
       c_paid_amount, check_date, invoice_number AS pay_user_doc, acctno, gl_code_disc, note
FROM file_lines JOIN invoice_numbers ON typed = pay_user_doc
WHERE is_payment
  AND file_id IN (SELECT file_id FROM file_titles WHERE missing_columns = '')
  AND file_id NOT IN (SELECT file_id FROM file_lines WHERE unreadable)
