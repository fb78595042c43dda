SELECT input_row, a.doc_no AS pay_doc_no, invoice_number AS pay_user_doc, s_acctno AS acctno,
       coalesce(receipt_date, TIMESTAMP '2026-09-01') AS pay_apply,
       (coalesce(a.doc_date, pay_apply)::DATE + 2)::TIMESTAMP AS pay_doc_date,
       coalesce(nullif(trim(a.doc_type, $WS), ''), 'I') AS pay_type, '110101-00' AS gl_code_amt,
       coalesce(nullif(trim(gl_code_disc, $WS), ''), '750201-00') AS gl_code_disc,
       a.subc, a.companyno, a.division, a.depart
FROM accepted
