WITH posted AS (
    SELECT l.doc_no, l.line, l.amount, l.netamount, l.c_netamount, l.pay_doc_no, a.doc_no AS invoice_doc_no, i.c_doc_total,
           coalesce(nullif(i.s_curency_base, ''), nullif(a.s_curency_base, ''), 'USD') AS base,
           coalesce(nullif(i.s_curency_conv, ''), nullif(a.s_curency_conv, ''), base) AS conv,
           [f FOR f IN [if(base = conv, 1, 0), i.curency_factor, a.curency_factor] IF isfinite(f) AND f <> 0][1] AS own_factor
    FROM lines l
    LEFT JOIN only_invoices a USING (invoice_number, s_acctno)
    LEFT JOIN only_inv_hdr i ON i.doc_no = a.doc_no
    WHERE l.s_doc_category = 'R2' AND s_pay_doc_category = 'IV'
),
tested AS (
    SELECT *, if(c_doc_total + amount + netamount + c_netamount IS NULL, NULL, coalesce(own_factor, factor)) AS used_factor
    FROM posted LEFT JOIN rates ON fr_code = base AND to_code = conv
)
SELECT doc_no, line, c_doc_total / used_factor AS expected_amount, c_netamount / used_factor AS expected_netamount,
       CASE WHEN used_factor IS NULL THEN 'NOT_TESTED' WHEN pay_doc_no IS DISTINCT FROM invoice_doc_no THEN 'OTHER_INVOICE'
            WHEN abs(netamount - expected_netamount) > 0.05 THEN 'NETAMOUNT_DIFFERS'
            WHEN abs(amount - expected_amount) > 0.05 THEN 'AMOUNT_DIFFERS' ELSE 'MATCH' END AS status
FROM tested
