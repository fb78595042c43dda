SELECT input_row, p.grp AS input_hdr_group_id,
       counter_value + row_number() OVER (PARTITION BY companyno, division_key ORDER BY p.first_row, input_row) AS line
FROM accepted p LEFT JOIN served s ON s.grp = p.grp AND role = 'R2_LINE_NO'
