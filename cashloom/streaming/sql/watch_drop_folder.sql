WITH findings AS (
    SELECT file_id, bool_or(unreadable) AS unreadable, count(*) FILTER (is_payment) AS payments,
           bool_or(is_payment AND row_id IS NULL) AS unknown_invoice
    FROM file_lines l
    LEFT JOIN invoice_numbers n ON typed = pay_user_doc
    LEFT JOIN only_invoices i ON i.invoice_number = n.invoice_number AND i.s_acctno = l.acctno
    GROUP BY file_id
),
verdicts AS (
    SELECT *, CASE WHEN missing_columns <> '' THEN 'MISSING_COLUMNS' WHEN unreadable THEN 'TYPE_MISMATCH'
                   WHEN unknown_invoice THEN 'REFERENCE_NOT_FOUND' END AS reason
    FROM file_titles LEFT JOIN findings USING (file_id)
)
SELECT file_id, if(reason IS NULL, 'PROCESSED', 'ERROR') AS folder, reason, missing_columns,
       if(reason IN ('MISSING_COLUMNS', 'TYPE_MISMATCH'), NULL, coalesce(payments, 0)) AS payment_count
FROM verdicts
