SELECT grp AS input_hdr_group_id, coalesce(least_base, home_currency) AS curency_base,
       coalesce(least_conv, curency_base) AS curency_conv, bases > 1 AS mixed_base, convs > 1 AS mixed_conv, factor_count,
       CASE WHEN factor_count = 1 THEN least_factor WHEN abs(amount) > 0.05 THEN c_amount / amount END AS curency_factor,
       CASE WHEN factor_count = 1 THEN 'COMMON_LINE_FACTOR' WHEN abs(amount) > 0.05 THEN 'EFFECTIVE_FROM_LINES'
            ELSE 'UNAVAILABLE_ZERO_MIXED_FACTOR_AMOUNT' END AS rate_status
FROM receipt_sums JOIN receipts USING (grp)
