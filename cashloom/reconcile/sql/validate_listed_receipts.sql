WITH listed AS (
    SELECT doc_no, (SELECT count(*) FROM standard_headers h WHERE h.doc_no = p.doc_no) AS header_count
    FROM (SELECT DISTINCT doc_no FROM plan_rows WHERE trim(sheet, $WS) = 'CHECK_HDR' AND doc_no IS NOT NULL) p
),
own AS (SELECT *, s_pay_doc_category = 'IV' AS is_iv FROM line_checks WHERE s_doc_category = 'R2'),
history AS (
    SELECT p.doc_no, count(*) AS history_line_count
    FROM (SELECT DISTINCT doc_no, pay_doc_no FROM own WHERE is_iv) p JOIN line_text USING (pay_doc_no)
    WHERE s_pay_doc_category = 'IV' GROUP BY p.doc_no
)
SELECT doc_no, listed.header_count, count(is_iv) AS line_count, count(*) FILTER (is_iv) AS iv_line_count,
       count(*) FILTER (is_iv AND (listed.header_count <> 1 OR balance_count <> 1 OR broken <> '')) AS mismatch_line_count,
       coalesce(max(history_line_count), 0) AS history_line_count
FROM listed LEFT JOIN own USING (doc_no) LEFT JOIN history USING (doc_no)
GROUP BY doc_no, listed.header_count
