WITH histories AS (
    SELECT row_id, max(added_dte) AS last_added, coalesce(sum(netamount), 0) AS whole,
           coalesce(sum(netamount) FILTER (doc_status IS DISTINCT FROM 9), 0) AS not_void,
           coalesce(sum(netamount) FILTER (netamount >= 0), 0) AS not_negative,
           coalesce(sum(netamount) FILTER (s_doc_category = 'R2'), 0) AS only_r2,
           whole + coalesce(sum(discount), 0) AS with_discount
    FROM balance_lines GROUP BY row_id
)
SELECT doc_no, s_acctno AS acctno, stored - whole AS paid_diff,
       CASE WHEN doc_status = 9 THEN 'VOID_INVOICE' WHEN abs(stored - not_void) <= 0.05 THEN 'VOID_LINES'
            WHEN abs(stored - not_negative) <= 0.05 THEN 'NEGATIVE_LINES' WHEN abs(stored - only_r2) <= 0.05 THEN 'OTHER_CATEGORIES'
            WHEN abs(stored - with_discount) <= 0.05 THEN 'DISCOUNT_INCLUDED'
            WHEN updated_dte > last_added + INTERVAL 120 SECONDS THEN 'LATER_CORRECTION' ELSE 'UNEXPLAINED' END AS cause
FROM (SELECT *, coalesce(paid_total, 0) AS stored FROM invoice_rows) JOIN histories USING (row_id)
WHERE abs(stored - whole) > 0.05
