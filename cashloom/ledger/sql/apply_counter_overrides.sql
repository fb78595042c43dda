WITH RECURSIVE entries AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place) AS step,
           upper(trim(e.role, $WS)) AS role, e.companyno, e.counter_before,
           CASE WHEN e.division IS NULL THEN '<NULL>' ELSE coalesce(nullif(trim(e.division, $WS), ''), '<BLANK>') END AS division_key
    FROM (SELECT file_id, unnest(mock_counters) AS e, generate_subscripts(mock_counters, 1) AS place FROM upload_files)
    WHERE trim(e.role, $WS) <> '' AND e.counter_before IS NOT NULL
),
-- Entries are applied one by one, to a list of the file's counters.
copies AS (
    SELECT file_id, 0::BIGINT AS step,
           (SELECT coalesce(list({'role': role, 'companyno': companyno, 'division_key': division_key,
                                  'counter_value': counter_value, 'counter_source': 'DB'}), []) FROM counters) AS copy
    FROM upload_files
    WHERE len(mock_counters) > 0 AND file_id NOT IN (
        SELECT file_id FROM entries
        WHERE role NOT IN ('CHECK_DOC_NO', 'R2_CHECK_NO', 'ACRN_CHECK_COUNTER', 'BC_BATCH_NO', 'R2_LINE_NO'))
    UNION ALL
    SELECT file_id, step,
           list_append([c FOR c IN copy IF NOT (c.role = role AND c.companyno IS NOT DISTINCT FROM companyno AND c.division_key = target)],
                       {'role': role, 'companyno': companyno, 'division_key': target,
                        'counter_value': counter_before, 'counter_source': 'EXCEL_MOCK'})
    FROM (SELECT e.*, copy,
                 [c.division_key FOR c IN copy IF c.role = e.role AND c.companyno IS NOT DISTINCT FROM e.companyno] AS present,
                 CASE e.division_key WHEN '<NULL>' THEN '<BLANK>' WHEN '<BLANK>' THEN '<NULL>' END AS other,
                 if(NOT list_contains(present, e.division_key) AND list_contains(present, other), other, e.division_key) AS target
          FROM copies JOIN entries e ON e.file_id = copies.file_id AND e.step = copies.step + 1)
)
SELECT file_id, unnest(copy, recursive := true) FROM (SELECT file_id, arg_max(copy, step) AS copy FROM copies GROUP BY file_id)
