SELECT grp AS input_hdr_group_id, line_count, c_applied, c_amount, c_applied - c_amount AS c_discount,
       applied, amount, applied - amount AS discount, coalesce(amount * account_factor, 0) AS account_amount
FROM receipt_sums JOIN receipts USING (grp)
