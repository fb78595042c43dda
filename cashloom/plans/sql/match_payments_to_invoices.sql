SELECT input_row, grp AS input_hdr_group_id, invoice_number, s_acctno AS acctno, match_count, a.doc_no AS pay_doc_no,
       CASE WHEN match_count = 0 THEN 'MISSING_ARAP' WHEN match_count > 1 THEN 'ARAP_NOT_UNIQUE'
            WHEN inv_hdr_count = 0 THEN 'MISSING_INV_HDR' WHEN inv_hdr_count > 1 THEN 'INV_HDR_NOT_UNIQUE'
            ELSE 'MATCHED' END AS status
FROM paid
