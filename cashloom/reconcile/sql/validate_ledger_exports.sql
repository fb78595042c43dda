SELECT 'CHECK_LINE_CORE' AS area, if(errors = '', 'MATCH', 'MISMATCH') AS status, 'YES' AS gating, count(*) AS row_count
FROM line_checks GROUP BY ALL
UNION ALL SELECT 'CHECK_HDR_CORE', status, 'YES', count(*) FROM header_checks GROUP BY status
UNION ALL SELECT 'ARAP_CUMULATIVE_DIAGNOSTIC', status, 'NO', count(*) FROM balance_checks GROUP BY status
