SELECT doc_no, s_doc_category AS doc_category, coalesce(h.row_count, 0) AS header_count, coalesce(l.row_count, 0) AS line_count,
       if(header_count = 1, h.total, NULL) AS header_total, coalesce(l.total, 0) AS line_total,
       CASE WHEN header_count = 0 THEN 'MISSING_CHECK_HDR' WHEN header_count > 1 THEN 'CHECK_HDR_NOT_UNIQUE'
            WHEN line_count = 0 THEN 'NO_CHECK_LINE' WHEN header_total IS NULL THEN 'NOT_TESTED'
            WHEN abs(header_total - line_total) <= 0.05 THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM (SELECT doc_no, s_doc_category, count(*) AS row_count, min(c_amount) AS total FROM headers GROUP BY ALL) h
FULL JOIN (SELECT doc_no, s_doc_category, count(*) AS row_count, sum(c_netamount) AS total FROM line_text GROUP BY ALL) l
     USING (doc_no, s_doc_category)
