WITH errors AS (
    SELECT unnest(['DISCOUNT', 'BALANCE_TOTAL', 'INVOICE_TOTAL', 'PAID_TOTAL', 'HEADER_FACTOR', 'PAY_DOC_DATE']) AS rule_name,
           unnest([abs(l.c_discount - l.c_amount + l.c_netamount) <= 0.05, abs(l.c_amount - b.c_doc_total) <= 0.05,
                   abs(l.c_amount - i.c_doc_total) <= 0.05, abs(l.c_netamount - b.c_paid_total) <= 0.05,
                   abs(l.netamount - l.c_netamount / if(isfinite(h.curency_factor), nullif(h.curency_factor, 0), NULL)) <= 0.05,
                   l.pay_doc_date::DATE = b.doc_date::DATE + 2]) AS holds
    FROM lines l
    LEFT JOIN (FROM headers QUALIFY count(*) OVER (PARTITION BY doc_no, s_doc_category) = 1) h USING (doc_no, s_doc_category)
    LEFT JOIN (FROM invoice_rows QUALIFY count(*) OVER (PARTITION BY doc_no, invoice_number, s_acctno) = 1) b
           ON b.doc_no = l.pay_doc_no AND b.invoice_number = l.invoice_number AND b.s_acctno = l.s_acctno
    LEFT JOIN only_inv_hdr i ON i.doc_no = l.pay_doc_no
    WHERE l.s_doc_category = 'R2' AND s_pay_doc_category = 'IV'
    UNION ALL
    SELECT unnest(['DISCOUNT', 'BALANCE_TOTAL', 'INVOICE_TOTAL', 'PAID_TOTAL', 'HEADER_FACTOR', 'PAY_DOC_DATE']), NULL
)
SELECT rule_name, count(holds) AS tested, count(*) FILTER (holds) AS matched, avg(holds::INT) AS match_rate
FROM errors GROUP BY rule_name
