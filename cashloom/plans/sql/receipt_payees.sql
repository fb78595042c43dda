SELECT grp AS input_hdr_group_id, coalesce(acctno, '') AS acctno, coalesce(subc, '') AS subc,
       customer_count AS match_count, name_count, payee,
       CASE WHEN name_count = 1 THEN if(customer_count = 1, 'UNIQUE_ROW', 'DUPLICATE_ROWS_SAME_NAME')
            WHEN customer_count = 0 THEN 'NO_MATCH' ELSE 'MULTIPLE_NAMES' END AS status
FROM receipts
