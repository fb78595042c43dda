WITH from_invoices AS (
    SELECT l.doc_no, max(curency_state) AS greatest_state, min(curency_state) AS least_state,
           list(DISTINCT curency_factor) FILTER (isfinite(curency_factor) AND curency_factor <> 0) AS factors
    FROM line_text l JOIN only_inv_hdr i ON i.doc_no = l.pay_doc_no
    WHERE s_doc_category = 'R2' AND s_pay_doc_category = 'IV' GROUP BY l.doc_no
),
outcomes AS (
    SELECT [nullif(trim(h.payee, $WS), '') = c.name,
            nullif(trim(h.account_no, $WS), '') = nullif(trim(b.account_no, $WS), ''),
            nullif(trim(h.gl_code, $WS), '') = nullif(trim(b.gl_code, $WS), ''),
            payment_date::DATE = check_date::DATE,
            curency_state = greatest_state,
            curency_state = least_state,
            if(isfinite(curency_factor) AND len(factors) = 1, abs(curency_factor - factors[1]) <= 1e-6, NULL),
            if(isfinite(curency_factor), abs(curency_factor - c_amount::DOUBLE / nullif(amount, 0)) <= 1e-6, NULL)
           ] AS holds
    FROM standard_headers h
    LEFT JOIN from_invoices USING (doc_no)
    LEFT JOIN (FROM bank_rows QUALIFY count(*) OVER (PARTITION BY s_bank_id, s_curency_base) = 1) b
           ON b.s_bank_id = h.s_bank_id AND b.s_curency_base = h.s_account_currency
    LEFT JOIN (SELECT s_acctno, s_subc, max(s_name) AS name FROM customer_rows WHERE s_name <> ''
               GROUP BY s_acctno, s_subc HAVING count(DISTINCT s_name) = 1) c USING (s_acctno, s_subc)
    UNION ALL SELECT []
)
SELECT rule_name, count(holds) AS tested, count(*) FILTER (holds) AS matched, avg(holds::INT) AS match_rate
FROM (SELECT unnest(['PAYEE', 'ACCOUNT_NO', 'GL_CODE', 'PAYMENT_DATE', 'GREATEST_STATE', 'LEAST_STATE',
                     'COMMON_FACTOR', 'EFFECTIVE_FACTOR']) AS rule_name, unnest(holds) AS holds
      FROM outcomes)
GROUP BY rule_name
