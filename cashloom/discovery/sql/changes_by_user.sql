WITH audited AS (
    SELECT 'check_hdr' AS table_name, added_usr, added_dte, updated_usr, updated_dte FROM check_hdr
    UNION ALL SELECT 'check_line', added_usr, added_dte, updated_usr, updated_dte FROM check_line
    UNION ALL SELECT 'account_ar_ap', added_usr, added_dte, updated_usr, updated_dte FROM account_ar_ap
    UNION ALL SELECT 'inv_hdr', added_usr, added_dte, updated_usr, updated_dte FROM inv_hdr
    UNION ALL SELECT 'custvend', added_usr, added_dte, updated_usr, updated_dte FROM custvend
    UNION ALL SELECT 'tblconv', NULL, added_dte, NULL, NULL FROM tblconv
)
SELECT coalesce(trim(who, $WS), '') AS changed_by, table_name, audit_column,
       count(*) AS row_count, min(moment) AS first_change, max(moment) AS last_change
FROM (SELECT table_name, 'added_dte' AS audit_column, added_usr AS who, added_dte AS moment FROM audited
      UNION ALL SELECT table_name, 'updated_dte', updated_usr, updated_dte FROM audited)
WHERE moment BETWEEN TIMESTAMP '2026-07-22 13:15:00' AND TIMESTAMP '2026-07-22 13:30:00'
GROUP BY ALL
