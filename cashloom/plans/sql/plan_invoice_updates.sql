SELECT input_row, a.doc_no, invoice_number AS user_doc, i.doc_total, i.c_doc_total,
       round(coalesce(a.paid_total, 0) + netamount, 12) AS paid_total, coalesce(a.c_paid_total, 0) + c_paid_amount AS c_paid_total,
       'TEST' AS updated_usr, TIMESTAMP '2026-09-01' AS updated_dte
FROM accepted
