WITH RECURSIVE receivable AS (SELECT doc_no, crdt_doc_no FROM headers WHERE s_doc_type = 'AR'),
documents AS (
    SELECT doc_no, min(crdt_doc_no) FILTER (crdt_doc_no <> doc_no AND crdt_doc_no IN (SELECT doc_no FROM receivable)) AS parent
    FROM receivable GROUP BY doc_no
),
chains AS (
    SELECT doc_no, doc_no AS root_doc_no, 0 AS depth FROM documents WHERE parent IS NULL
    UNION ALL SELECT d.doc_no, root_doc_no, depth + 1 FROM chains c JOIN documents d ON d.parent = c.doc_no
)
SELECT doc_no, root_doc_no, depth, chain_size
FROM documents LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_doc_no) AS chain_size FROM chains) USING (doc_no)
