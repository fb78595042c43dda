WITH times AS (
    SELECT 'check_hdr' AS table_name, added_dte, updated_dte FROM check_hdr
    UNION ALL SELECT 'check_line', added_dte, updated_dte FROM check_line
    UNION ALL SELECT 'account_ar_ap', added_dte, updated_dte FROM account_ar_ap
    UNION ALL SELECT 'inv_hdr', added_dte, updated_dte FROM inv_hdr
    UNION ALL SELECT 'custvend', added_dte, updated_dte FROM custvend
    UNION ALL SELECT 'tblconv', added_dte, NULL FROM tblconv
)
SELECT table_name, audit_column, count(*) AS row_count, min(changed_at) AS first_change, max(changed_at) AS last_change
FROM times UNPIVOT (changed_at FOR audit_column IN (added_dte, updated_dte))
WHERE changed_at BETWEEN '2026-07-22 13:15:00' AND '2026-07-22 13:30:00'
GROUP BY table_name, audit_column
