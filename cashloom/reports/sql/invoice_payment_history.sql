SELECT pay_doc_no, pay_day, count(*) AS line_count, sum(coalesce(c_netamount, 0)) AS c_paid,
       sum(sum(coalesce(netamount, 0))) OVER so_far AS paid_total, sum(sum(coalesce(c_netamount, 0))) OVER so_far AS c_paid_total,
       (pay_day - lag(pay_day) OVER so_far)::INT AS days_since_previous
FROM (SELECT *, pay_apply::DATE AS pay_day FROM line_text)
WHERE s_pay_doc_category = 'IV' AND pay_doc_no IS NOT NULL AND pay_day IS NOT NULL
GROUP BY pay_doc_no, pay_day
WINDOW so_far AS (PARTITION BY pay_doc_no ORDER BY pay_day)
