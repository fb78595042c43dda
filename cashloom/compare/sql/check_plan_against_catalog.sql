WITH entries AS (SELECT *, coalesce(trim(name, $WS), '') AS s_name FROM catalog),
targets AS (
    SELECT if(s_name = 'ACCOUNT_AR_AP', 'ARAP_UPDATE', s_name) AS sheet, object_id FROM entries
    WHERE kind = 'OBJECT' AND trim(object_type, $WS) = 'U' AND trim(schema_name, $WS) = 'dbo'
      AND s_name IN ('CHECK_HDR', 'CHECK_LINE', 'ACCOUNT_AR_AP')
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY s_name)),
declared AS (
    SELECT object_id, s_name AS column_name, type_id, max_length FROM entries WHERE kind = 'COLUMN'
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY object_id, s_name)),
types AS (
    SELECT type_id, s_name AS data_type FROM entries WHERE kind = 'TYPE'
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY type_id)),
cells AS (
    SELECT sheet, trim(cell.name, $WS) AS column_name, trim(cell.value, $WS) AS text, length(rtrim(cell.value, $WS)) AS size,
           coalesce(trim(cell.state, $WS), '') NOT IN ('NULL', 'BLANK') AND text <> '' AS has_value
    FROM (SELECT trim(sheet, $WS) AS sheet, unnest(cells) AS cell FROM plan_rows)
    WHERE sheet IN ('CHECK_HDR', 'CHECK_LINE', 'ARAP_UPDATE') AND column_name <> '')
SELECT sheet, column_name, data_type,
       count(*) FILTER (has_value) AS value_cells,
       coalesce(max(size) FILTER (has_value), 0) AS longest_value,
       count(*) FILTER (has_value AND CASE
           WHEN data_type IN ('char', 'varchar') THEN max_length >= 0 AND size > max_length
           WHEN data_type IN ('nchar', 'nvarchar') THEN max_length >= 0 AND 2 * size > max_length
           WHEN data_type = 'datetime' THEN NOT regexp_full_match(text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                                            OR try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NULL
           WHEN data_type IN ('decimal', 'float') THEN NOT regexp_full_match(text, '-?[0-9]{1,16}(\.[0-9]{1,12})?')
           WHEN data_type IN ('int', 'bigint') THEN NOT regexp_full_match(text, '-?[0-9]{1,16}(\.0{1,12})?')
                                                    OR (data_type = 'int' AND try_cast(text AS INT) IS NULL) END) AS misfit_cells,
       CASE WHEN data_type IS NULL THEN 'UNKNOWN_COLUMN' WHEN misfit_cells > 0 THEN 'MISFIT' ELSE 'FITS' END AS status
FROM cells
LEFT JOIN (SELECT * FROM targets JOIN declared USING (object_id) JOIN types USING (type_id)) USING (sheet, column_name)
GROUP BY sheet, column_name, data_type
