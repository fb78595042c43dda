WITH draws AS (
    SELECT grp, role, counter_value + row_number() OVER (PARTITION BY role, companyno, division_key ORDER BY first_row) AS number
    FROM served WHERE numbered
)
SELECT grp AS input_hdr_group_id, companyno, scope_division AS division_key,
       max(number) FILTER (role = 'CHECK_DOC_NO') AS doc_no,
       printf('%06d', max(number) FILTER (role = 'R2_CHECK_NO')) AS check_no,
       max(number) FILTER (role = 'ACRN_CHECK_COUNTER') AS check_counter
FROM receipts LEFT JOIN draws USING (grp)
GROUP BY grp, companyno, scope_division
