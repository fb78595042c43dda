WITH used AS (
    SELECT role, companyno, division_key, counter_value, source_row_count,
           CASE role WHEN 'R2_LINE_NO' THEN sum(line_count)::BIGINT
                     WHEN 'BC_BATCH_NO' THEN count(DISTINCT scope_division) FILTER (numbered)
                     ELSE count(*) FILTER (numbered) END AS increment_used
    FROM served JOIN receipt_sums USING (grp)
    GROUP BY role, companyno, division_key, counter_value, source_row_count
)
SELECT role, companyno, division_key, counter_value AS counter_before, counter_value + increment_used AS counter_after,
       increment_used, source_row_count
FROM used WHERE increment_used > 0
