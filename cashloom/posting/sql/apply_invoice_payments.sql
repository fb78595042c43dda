WITH added AS (
    SELECT a.row_id, i.doc_total, i.c_doc_total, fsum(netamount) AS paid, sum(c_paid_amount) AS c_paid FROM accepted GROUP BY ALL
)
SELECT doc_no, line, doc_category, acctno, doc_total, c_doc_total, paid_total::DOUBLE AS paid_total, c_paid_total,
       updated_usr, updated_dte
FROM arap_text ANTI JOIN added USING (row_id)
UNION ALL
SELECT doc_no, line, doc_category, acctno, added.doc_total, added.c_doc_total, coalesce(paid_total, 0) + paid,
       coalesce(c_paid_total, 0) + c_paid, 'TEST', TIMESTAMP '2026-09-01'
FROM arap_text JOIN added USING (row_id)
