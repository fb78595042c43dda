SELECT input_row, grp AS input_hdr_group_id, min(l.doc_no) AS posted_doc_no, count(*) AS line_count
FROM pays p JOIN receipt_values r USING (grp) JOIN lines l USING (invoice_number, s_acctno)
WHERE l.s_doc_category = 'R2' AND l.s_pay_doc_category = 'IV' AND l.doc_status IS DISTINCT FROM 9 AND invoice_number <> ''
  AND abs(l.c_netamount - p.c_paid_amount) <= 0.05 AND l.pay_apply::DATE = r.check_date::DATE
GROUP BY input_row, grp
