WITH picked AS (
    SELECT plan_row_id, [trim(c.name, $WS) FOR c IN cells] AS names,
           coalesce(trim(cells[list_position(names, 'ROLE')].value, $WS), '') AS role,
           trim(cells[list_position(names, 'COMPANYNO')].value, $WS) AS company_text,
           trim(cells[list_position(names, 'COUNTER_AFTER')].value, $WS) AS after_text,
           cells[list_position(names, 'DIVISION')] AS division_cell
    FROM plan_rows WHERE trim(sheet, $WS) = 'COUNTER_UPDATE'
),
planned AS (
    SELECT plan_row_id, role,
           try_cast(regexp_extract(COLUMNS('(.*)_text'), '^(-?[0-9]{1,16})(\.0{1,12})?$', 1) AS BIGINT) AS "\1_number",
           CASE trim(division_cell.state, $WS) WHEN 'NULL' THEN NULL WHEN 'BLANK' THEN ''
                ELSE coalesce(trim(division_cell.value, $WS), '') END AS division
    FROM picked
)
SELECT plan_row_id, p.role, after_number AS counter_after, count(c.role) AS stored_count,
       if(count(DISTINCT counter) = 1, max(counter), NULL) AS stored_counter,
       CASE WHEN stored_count = 0 THEN 'ROW_NOT_FOUND' WHEN count(DISTINCT counter) > 1 THEN 'ROW_NOT_UNIQUE'
            WHEN after_number = stored_counter THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM planned p
LEFT JOIN counter_rows c ON s_snapshot_label = 'LIVE' AND c.role = p.role AND c.companyno = company_number
                        AND trim(c.division, $WS) IS NOT DISTINCT FROM p.division
GROUP BY plan_row_id, p.role, after_number
