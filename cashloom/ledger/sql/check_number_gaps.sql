WITH used AS (
    SELECT s_company AS company, division_key, try_cast(s_check_no AS BIGINT) AS number, count(DISTINCT doc_no) AS uses
    FROM standard_headers WHERE regexp_full_match(s_check_no, '[0-9]{1,18}') GROUP BY ALL
)
SELECT company, division_key, 'GAP' AS finding, number + 1 AS first_number, following - 1 AS last_number,
       following - number - 1 AS number_count
FROM (SELECT *, lead(number) OVER (PARTITION BY company, division_key ORDER BY number) AS following FROM used)
WHERE following > number + 1
UNION ALL
SELECT company, division_key, 'REUSED', number, number, uses FROM used WHERE uses > 1
