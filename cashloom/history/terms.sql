-- The terms of history, where text is only right-trimmed and nulls never match.
past_headers AS (
    SELECT h.*, (SELECT count(*) = 1 FROM bank_rows b
                 WHERE rtrim(b.bank_id, $WS) = rtrim(h.bank_id, $WS) AND b.s_curency_base = h.s_account_currency
                   AND b.curency_base IS NOT NULL AND h.account_currency IS NOT NULL) AS has_bank_account
    FROM (SELECT * FROM headers WHERE rtrim(doc_type, $WS) = 'AR' AND rtrim(doc_category, $WS) = 'R2'
          QUALIFY count(*) OVER (PARTITION BY doc_no) = 1) h
),
past_lines AS (
    SELECT l.*, coalesce(rtrim(l.pay_doc_category, $WS) = 'IV', false) AS is_iv,
           coalesce(i.doc_no = l.pay_doc_no, false) AS is_safe, c.acctno IS NOT NULL AS has_customer,
           rtrim(a.subc, $WS) AS invoice_subc,
           coalesce(i.curency_base, a.curency_base) AS base, coalesce(i.curency_conv, a.curency_conv) AS conv,
           CASE WHEN upper(rtrim(base, $WS)) = upper(rtrim(conv, $WS)) THEN 1
                WHEN isfinite(i.curency_factor) AND i.curency_factor <> 0 THEN i.curency_factor
                WHEN isfinite(a.curency_factor) AND a.curency_factor <> 0 THEN a.curency_factor END AS factor
    FROM check_line l
    LEFT JOIN (SELECT * FROM account_ar_ap WHERE coalesce(line, 0) = 0 AND rtrim(doc_category, $WS) = 'IV'
               QUALIFY count(*) OVER (PARTITION BY rtrim(user_doc, $WS), rtrim(acctno, $WS)) = 1) a
           ON rtrim(a.user_doc, $WS) = rtrim(l.pay_user_doc, $WS) AND rtrim(a.acctno, $WS) = rtrim(l.acctno, $WS)
    LEFT JOIN only_inv_hdr i ON i.doc_no = a.doc_no
    LEFT JOIN (SELECT rtrim(acctno, $WS) AS acctno, rtrim(subc, $WS) AS subc FROM custvend WHERE rtrim(cust_vend, $WS) = 'C'
               GROUP BY 1, 2 HAVING count(DISTINCT nullif(rtrim(name, $WS), '')) = 1) c
           ON c.acctno = rtrim(l.acctno, $WS) AND c.subc = rtrim(a.subc, $WS)
    WHERE rtrim(l.doc_category, $WS) = 'R2'
)
