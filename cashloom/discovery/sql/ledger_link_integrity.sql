WITH matches(link, found) AS (
    SELECT 'LINE_HEADER', header_count FROM line_checks
    UNION ALL SELECT 'LINE_BALANCE', balance_count FROM line_checks WHERE s_pay_doc_category = 'IV'
    UNION ALL SELECT 'HEADER_LINE', (SELECT count(*) FROM line_text l WHERE l.doc_no = h.doc_no AND l.s_doc_category = h.s_doc_category)
              FROM headers h
    UNION ALL SELECT 'INVOICE_INV_HDR', (SELECT count(*) FROM inv_hdr i WHERE i.doc_no = a.doc_no) FROM invoice_rows a
    UNION ALL SELECT 'HEADER_BANK', (SELECT count(*) FROM bank_rows b WHERE b.s_bank_id = h.s_bank_id AND b.s_curency_base = h.s_account_currency)
              FROM standard_headers h
    UNION ALL SELECT 'HEADER_CUSTOMER', (SELECT count(*) FROM customer_rows c WHERE c.s_acctno = h.s_acctno AND c.s_subc = h.s_subc)
              FROM standard_headers h
    UNION ALL SELECT unnest(['LINE_HEADER', 'LINE_BALANCE', 'HEADER_LINE', 'INVOICE_INV_HDR', 'HEADER_BANK', 'HEADER_CUSTOMER']), NULL
)
SELECT link, count(*) FILTER (found = 0) AS no_match, count(*) FILTER (found = 1) AS one_match,
       count(*) FILTER (found > 1) AS many_matches, coalesce(max(found), 0) AS max_matches
FROM matches GROUP BY link
