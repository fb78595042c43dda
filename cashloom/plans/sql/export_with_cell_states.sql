WITH sheet AS (
    SELECT row_number() OVER (ORDER BY first_row, input_row) + 1 AS output_row_number, to_json(a) AS content
    FROM converted WHERE a IS NOT NULL
),
cells AS (
    SELECT output_row_number, column_name, content ->> lower(column_name) AS text,
           text IS NULL OR (column_type = 'DOUBLE' AND NOT isfinite(try_cast(text AS DOUBLE))) AS is_null
    FROM sheet JOIN stored_columns ON stored_columns.sheet = 'ARAP_UPDATE'
)
SELECT output_row_number, column_name, if(is_null, 'NULL', 'BLANK') AS value_state
FROM cells WHERE is_null OR trim(text, $WS) = ''
