WITH frequencies AS (
    SELECT sheet, column_name, column_type, trim(content ->> lower(column_name), $WS) AS text, count(content) AS frequency
    FROM stored_columns LEFT JOIN stored_rows USING (sheet) GROUP BY ALL
),
typed AS (
    SELECT *, if(column_type = 'DOUBLE' AND NOT isfinite(try_cast(text AS DOUBLE)), NULL, text) AS value FROM frequencies
)
SELECT if(sheet = 'ARAP_UPDATE', 'account_ar_ap', lower(sheet)) AS table_name, lower(column_name) AS column_name,
       sum(frequency)::BIGINT AS row_count, sum(if(value IS NULL, frequency, 0))::BIGINT AS null_count,
       sum(if(value = '', frequency, 0))::BIGINT AS blank_count,
       sum(if(column_type <> 'VARCHAR' AND try_cast(value AS DOUBLE) = 0, frequency, 0))::BIGINT AS zero_count,
       count(*) FILTER (value <> '') AS distinct_count, max(if(value <> '', frequency, 0)) AS top_count
FROM typed GROUP BY 1, 2
