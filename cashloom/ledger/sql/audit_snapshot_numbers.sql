WITH moves AS (
    SELECT role, companyno, division_key,
           max(counter) FILTER (s_snapshot_label = 'BEFORE') AS low, max(counter) FILTER (s_snapshot_label = 'AFTER') AS high
    FROM counter_rows WHERE role IS NOT NULL AND companyno IS NOT NULL GROUP BY ALL
)
SELECT m.role, companyno, m.division_key, high - low AS issued, count(number) AS found, high - low - count(number) AS missing
FROM moves m
LEFT JOIN used_numbers u ON u.role = m.role AND u.company = m.companyno::VARCHAR AND u.division_key = m.division_key
                        AND number > low AND number <= high
WHERE high > low
GROUP BY m.role, companyno, m.division_key, low, high
