SELECT doc_no, s_doc_category AS doc_category, c_amount, other_line_count,
       sum_c_netamount - other_amount AS invoice_amount, other_amount,
       CASE WHEN abs(c_amount - sum_c_netamount) <= 0.05
            THEN if(abs(c_amount - invoice_amount) <= 0.05, 'NO_EFFECT', 'INCLUDED')
            ELSE if(abs(c_amount - invoice_amount) <= 0.05, 'LEFT_OUT', 'UNEXPLAINED') END AS treatment
FROM headers
JOIN line_sums USING (doc_no, s_doc_category)
JOIN (SELECT doc_no, s_doc_category, count(*) AS other_line_count, sum(coalesce(c_netamount, 0)) AS other_amount
      FROM line_text WHERE s_pay_doc_category <> 'IV' GROUP BY doc_no, s_doc_category) USING (doc_no, s_doc_category)
