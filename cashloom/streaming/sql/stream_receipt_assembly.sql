SELECT grp AS input_hdr_group_id, payment_count, file_count, c_amount, bank_id, check_date,
       greatest(banks, currencies, dates, accounts, notes) <= 1 AS consistent, last_upload
FROM receipt_values
JOIN (SELECT grp, count(DISTINCT trim(upload_file, $WS)) AS file_count, sum(coalesce(c_paid_amount, 0)) AS c_amount,
             max(uploaded_at) AS last_upload
      FROM pays GROUP BY grp) USING (grp)
