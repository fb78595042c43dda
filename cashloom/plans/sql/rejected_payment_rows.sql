SELECT input_row, p.upload_file, a.doc_no AS pay_doc_no,
       CASE WHEN grp IS NULL THEN 'NULL_KEY' WHEN match_count > 1 THEN 'ARAP_NOT_UNIQUE' WHEN a IS NULL THEN 'MISSING_ARAP'
            WHEN inv_hdr_count = 0 THEN 'MISSING_INV_HDR' WHEN inv_hdr_count > 1 THEN 'INV_HDR_NOT_UNIQUE'
            WHEN i.doc_total IS NULL THEN 'MISSING_INV_DOC_TOTAL' WHEN i.c_doc_total IS NULL THEN 'MISSING_INV_C_DOC_TOTAL'
            WHEN p.c_paid_amount IS NULL THEN 'MISSING_C_PAID_AMOUNT' WHEN factor IS NULL THEN 'NO_LINE_CURENCY_FACTOR'
            WHEN account_factor IS NULL THEN 'NO_PAYMENT_ACCOUNT_FACTOR' END AS reason
FROM payments p LEFT JOIN converted USING (input_row)
WHERE reason IS NOT NULL
