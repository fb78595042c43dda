-- Saved plans against the ledger. Stored rows are taken apart through their JSON form.
stored_rows AS (
    SELECT 'CHECK_HDR' AS sheet, doc_no::VARCHAR AS record, to_json(t) AS content
    FROM (SELECT COLUMNS(*)::VARCHAR FROM check_hdr) t
    UNION ALL SELECT 'CHECK_LINE', doc_no || '/' || line, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM check_line) t
    UNION ALL SELECT 'ARAP_UPDATE',
                     concat(doc_no, '/', coalesce(line, '0'), '/', trim(doc_category, $WS), chr(9), trim(acctno, $WS)), to_json(t)
              FROM (SELECT COLUMNS(*)::VARCHAR FROM account_ar_ap) t
),
stored_columns AS (
    SELECT 'CHECK_HDR' AS sheet, upper(column_name) AS column_name, column_type FROM (DESCRIBE check_hdr)
    UNION ALL SELECT 'CHECK_LINE', upper(column_name), column_type FROM (DESCRIBE check_line)
    UNION ALL SELECT 'ARAP_UPDATE', upper(column_name), column_type FROM (DESCRIBE account_ar_ap)
),
saved_rows AS (
    SELECT plan_row_id, sheet, cells, coalesce(stored_count, 0) AS stored_count, content
    FROM (SELECT plan_row_id, trim(sheet, $WS) AS sheet, cells,
                 doc_no || CASE trim(sheet, $WS) WHEN 'CHECK_HDR' THEN '' WHEN 'CHECK_LINE' THEN '/' || line
                           ELSE concat('/', coalesce(line, 0), '/', trim(doc_category, $WS), chr(9), trim(acctno, $WS)) END AS record
          FROM plan_rows)
    LEFT JOIN (SELECT sheet, record, count(*) AS stored_count, first(content) AS content FROM stored_rows GROUP BY ALL)
         USING (sheet, record)
    WHERE sheet IN ('CHECK_HDR', 'CHECK_LINE', 'ARAP_UPDATE')
),
saved_cells AS (
    SELECT c.* EXCLUDE (content, cell), column_type, cell.value AS planned,
           CASE WHEN trim(cell.state, $WS) IN ('NULL', 'BLANK') THEN trim(cell.state, $WS)
                WHEN trim(cell.value, $WS) <> '' THEN 'VALUE' ELSE 'EMPTY_UNKNOWN' END AS output_state,
           content ->> lower(s.column_name) AS stored,
           CASE WHEN column_type IS NULL THEN 'NOT_APPLICABLE' WHEN stored_count = 0 THEN 'NOT_FOUND'
                WHEN stored_count > 1 THEN 'MULTIPLE'
                WHEN stored IS NULL OR (column_type = 'DOUBLE' AND NOT isfinite(try_cast(stored AS DOUBLE))) THEN 'NULL'
                WHEN trim(stored, $WS) = '' THEN 'BLANK' ELSE 'VALUE' END AS stored_state
    FROM (SELECT *, coalesce(trim(cell.name, $WS), '') AS column_name
          FROM (SELECT * EXCLUDE (cells), unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM saved_rows)) c
    LEFT JOIN stored_columns s USING (sheet, column_name)
),
cell_checks AS (
    SELECT *,
           try_cast(regexp_extract(trim(planned, $WS), '^-?[0-9]{1,16}(\.[0-9]{1,12})?$') AS DECIMAL(36, 12)) AS planned_number,
           try_strptime(regexp_extract(trim(planned, $WS), '^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?$'),
                        ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS planned_time,
           CASE WHEN column_type = 'TIMESTAMP' THEN abs(epoch_us(planned_time) - epoch_us(try_cast(stored AS TIMESTAMP))) <= 120000000
                WHEN column_type = 'DOUBLE' THEN abs(planned_number - try_cast(stored AS DOUBLE)) <= 1e-8
                WHEN column_type <> 'VARCHAR' THEN abs(planned_number - try_cast(stored AS DECIMAL(36, 12))) <=
                     if(column_type LIKE 'DECIMAL%' AND NOT regexp_matches(column_name, 'ORIG_|_DISCREPANCY'), 0.05, 0.00000001)
                WHEN planned_number IS NOT NULL AND regexp_full_match(trim(stored, $WS), '-?[0-9]{1,16}(\.[0-9]{1,12})?')
                     THEN abs(planned_number - try_cast(trim(stored, $WS) AS DECIMAL(36, 12))) <= 0.00000001
                WHEN column_name IN ('ACCOUNT_CURRENCY', 'CURENCY_BASE', 'CURENCY_CONV')
                     THEN regexp_replace(upper(trim(planned, $WS)), '^RMB$', 'CNY') = regexp_replace(upper(trim(stored, $WS)), '^RMB$', 'CNY')
                ELSE rtrim(planned, $WS) = rtrim(stored, $WS) END AS agrees,
           CASE WHEN column_type IS NULL THEN 'OUTPUT_ONLY_COLUMN' WHEN stored_count = 0 THEN 'ROW_NOT_FOUND'
                WHEN stored_count > 1 THEN 'ROW_NOT_UNIQUE'
                WHEN output_state = 'EMPTY_UNKNOWN' AND stored_state IN ('NULL', 'BLANK') THEN 'EMPTY_STATE_UNKNOWN'
                WHEN output_state = stored_state AND (output_state <> 'VALUE' OR agrees) THEN 'MATCH'
                ELSE 'MISMATCH' END AS status
    FROM saved_cells
),
row_checks AS (
    SELECT plan_row_id, r.sheet, r.stored_count,
           coalesce(string_agg(column_name, ', ' ORDER BY place) FILTER (status = 'MISMATCH' OR status LIKE 'ROW%'), '') AS mismatch_columns,
           coalesce(string_agg(column_name, ', ' ORDER BY place) FILTER (status = 'EMPTY_STATE_UNKNOWN'), '') AS uncertain_columns,
           CASE WHEN mismatch_columns <> '' THEN 'MISMATCH' WHEN uncertain_columns <> '' THEN 'EMPTY_STATE_UNKNOWN'
                ELSE 'MATCH' END AS row_status
    FROM saved_rows r LEFT JOIN cell_checks USING (plan_row_id) GROUP BY plan_row_id, r.sheet, r.stored_count
)
