SELECT pay_doc_no, invoice_number, s_acctno AS acctno, count(*) AS line_count, sum(coalesce(netamount, 0)) AS paid_total,
       sum(coalesce(c_netamount, 0)) AS c_paid_total, max(added_dte) AS last_added
FROM lines WHERE s_pay_doc_category = 'IV' AND pay_doc_no IS NOT NULL GROUP BY 1, 2, 3
