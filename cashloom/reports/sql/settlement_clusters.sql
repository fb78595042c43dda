WITH RECURSIVE paying AS (
    SELECT DISTINCT doc_no || s_doc_category AS receipt, pay_doc_no,
           min(pay_doc_no) OVER (PARTITION BY doc_no, s_doc_category) AS first_invoice
    FROM line_text WHERE s_pay_doc_category = 'IV' AND pay_doc_no IS NOT NULL
),
links(one, other) AS (SELECT pay_doc_no, first_invoice FROM paying UNION SELECT first_invoice, pay_doc_no FROM paying),
reach(origin, pay_doc_no) AS (
    SELECT first_invoice, first_invoice FROM paying
    UNION SELECT origin, other FROM reach JOIN links ON one = pay_doc_no AND other > origin
),
clusters AS (SELECT pay_doc_no, min(origin) AS cluster_id FROM reach GROUP BY pay_doc_no)
SELECT pay_doc_no, cluster_id, invoice_count, receipt_count
FROM clusters
JOIN (SELECT cluster_id, count(DISTINCT pay_doc_no) AS invoice_count, count(DISTINCT receipt) AS receipt_count
      FROM clusters JOIN paying USING (pay_doc_no) GROUP BY cluster_id) USING (cluster_id)
