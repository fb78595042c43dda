WITH owed AS (
    SELECT *, coalesce(doc_total, 0) - coalesce(paid_total, 0) - coalesce(discount_amt, 0) - coalesce(void_total, 0) AS owed,
           DATE '2026-08-31' - coalesce(due_date, doc_date)::DATE AS days
    FROM invoice_rows
)
SELECT s_acctno AS acctno, if(s_curency_base = '', 'USD', s_curency_base) AS curency_base,
       CASE WHEN days > 90 THEN 'OVER_90' WHEN days > 60 THEN '61-90' WHEN days > 30 THEN '31-60' WHEN days > 0 THEN '1-30'
            WHEN days <= 0 THEN 'CURRENT' ELSE 'UNDATED' END AS age_bucket,
       count(*) AS invoice_count, sum(owed) AS open_amount
FROM owed WHERE owed > 0.05 GROUP BY 1, 2, 3
