WITH audited AS (
    SELECT 'check_hdr' AS table_name, added_usr, added_dte, updated_usr, updated_dte FROM check_hdr
    UNION ALL SELECT 'check_line', added_usr, added_dte, updated_usr, updated_dte FROM check_line
    UNION ALL SELECT 'account_ar_ap', added_usr, added_dte, updated_usr, updated_dte FROM account_ar_ap
),
changes AS (
    SELECT table_name, unnest(['ADDED', 'UPDATED']) AS change_kind, unnest([added_usr, updated_usr]) AS who,
           unnest([added_dte, updated_dte]) AS changed_at
    FROM audited
)
SELECT time_bucket(INTERVAL 15 MINUTES, changed_at) AS window_start, table_name, change_kind,
       coalesce(trim(who, $WS), '') AS user_code, count(*) AS row_count
FROM changes WHERE changed_at IS NOT NULL GROUP BY ALL
