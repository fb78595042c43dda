SELECT doc_no, s_doc_category AS doc_category, last_change, status
FROM header_checks
JOIN (SELECT doc_no, s_doc_category, max(changed) AS last_change
      FROM (SELECT doc_no, s_doc_category, unnest([added_dte, updated_dte]) AS changed FROM headers
            UNION ALL SELECT doc_no, s_doc_category, unnest([added_dte, updated_dte]) FROM line_text)
      GROUP BY ALL) USING (doc_no, s_doc_category)
WHERE last_change > TIMESTAMP '2026-08-01'
