WITH owed AS (
    SELECT *, coalesce(c_doc_total, 0) - coalesce(c_paid_total, 0) - coalesce(c_discount_amt, 0) - coalesce(c_void_total, 0) AS owed
    FROM invoice_rows
    WHERE s_curency_base NOT IN ('', s_curency_conv) AND s_curency_conv <> '' AND isfinite(curency_factor) AND curency_factor <> 0
)
SELECT companyno, s_curency_base AS curency_base, s_curency_conv AS curency_conv, count(*) AS invoice_count, sum(owed) AS c_open,
       fsum(owed / curency_factor) AS booked_value, sum(owed) / max(factor) AS current_value
FROM owed LEFT JOIN rates ON fr_code = s_curency_base AND to_code = s_curency_conv
WHERE owed > 0.05 GROUP BY 1, 2, 3
