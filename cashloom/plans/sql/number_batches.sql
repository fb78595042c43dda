SELECT companyno, scope_division AS division_key, min(first_row) AS first_row, count(*) AS receipt_count,
       counter_value + row_number() OVER (PARTITION BY companyno, s.division_key ORDER BY min(first_row)) AS batch_no
FROM served s WHERE numbered AND role = 'BC_BATCH_NO'
GROUP BY companyno, scope_division, s.division_key, counter_value
