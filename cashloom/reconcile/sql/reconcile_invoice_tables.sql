WITH stated AS (
    SELECT is_header, doc_no, acctno, doc_total, c_doc_total, curency_state,
           nullif(trim(user_doc, $WS), '') AS typed,
           CASE WHEN regexp_full_match(typed, '[0-9]+(\.0)?')
                THEN repeat('0', 8 - length(split_part(typed, '.', 1))) || split_part(typed, '.', 1) ELSE typed END AS number,
           regexp_replace(nullif(upper(trim(COLUMNS('^curency_(base|conv)$'), $WS)), ''), '^RMB$', 'CNY') AS "\1",
           CASE WHEN isfinite(curency_factor) AND curency_factor <> 0 THEN curency_factor END AS factor
    FROM (SELECT false AS is_header, * FROM invoice_rows UNION ALL BY NAME SELECT true AS is_header, * FROM inv_hdr)),
counted AS (SELECT doc_no, count(*) AS copies FROM inv_hdr GROUP BY doc_no)
SELECT b.doc_no, coalesce(trim(b.acctno, $WS), '') AS acctno,
       concat_ws(',', if(b.number <> h.number, 'USER_DOC', NULL),
                      if(abs(b.doc_total - h.doc_total) > 0.05, 'DOC_TOTAL', NULL),
                      if(abs(b.c_doc_total - h.c_doc_total) > 0.05, 'C_DOC_TOTAL', NULL),
                      if(b.curency_state <> h.curency_state, 'CURENCY_STATE', NULL),
                      if(b.base <> h.base, 'CURENCY_BASE', NULL),
                      if(b.conv <> h.conv, 'CURENCY_CONV', NULL),
                      if(abs(b.factor - h.factor) > 1e-8, 'CURENCY_FACTOR', NULL)) AS differing_fields,
       h.doc_total - b.doc_total AS doc_total_diff,
       h.c_doc_total - b.c_doc_total AS c_doc_total_diff,
       CASE WHEN copies IS NULL THEN 'MISSING_INV_HDR' WHEN copies > 1 THEN 'INV_HDR_NOT_UNIQUE'
            WHEN differing_fields <> '' THEN 'MISMATCH' ELSE 'MATCH' END AS status
FROM stated b
LEFT JOIN counted ON counted.doc_no = b.doc_no
LEFT JOIN (SELECT stated.* FROM stated JOIN counted USING (doc_no) WHERE is_header AND copies = 1) h
     ON h.doc_no = b.doc_no
WHERE NOT b.is_header
