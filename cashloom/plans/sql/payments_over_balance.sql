SELECT input_row, a.doc_no AS pay_doc_no, coalesce(a.c_paid_total, 0) + sum(c_paid_amount) OVER so_far AS running_c_paid,
       running_c_paid - i.c_doc_total AS c_excess, count(*) OVER so_far - 1 AS earlier_payments
FROM paid WHERE c_paid_amount IS NOT NULL AND i.c_doc_total IS NOT NULL
WINDOW so_far AS (PARTITION BY a.row_id ORDER BY input_row)
QUALIFY c_excess > 0.05
