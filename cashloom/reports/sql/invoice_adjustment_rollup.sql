WITH RECURSIVE documents AS (
    SELECT doc_no, coalesce(max(doc_total), 0) AS total, bool_or(s_doc_category = 'IV') AS is_root,
           min(parent_doc_no) FILTER (parent_doc_no <> doc_no AND parent_doc_no IN (SELECT doc_no FROM balance_rows)) AS parent
    FROM balance_rows GROUP BY doc_no
),
families AS (
    SELECT doc_no AS root, doc_no, total, 0 AS depth FROM documents WHERE is_root
    UNION ALL SELECT root, d.doc_no, d.total, depth + 1 FROM families f JOIN documents d ON d.parent = f.doc_no AND NOT d.is_root
)
SELECT root AS doc_no, count(*) - 1 AS adjustment_count, max(depth) AS max_depth,
       sum(total) FILTER (depth > 0) AS adjustment_total, sum(total) AS net_total
FROM families GROUP BY root HAVING count(*) > 1
