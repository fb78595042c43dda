-- The terms of reconciliation: checks of lines, headers and balances.
line_links AS (
    SELECT l.*,
           (SELECT count(*) FROM headers h WHERE h.doc_no = l.doc_no AND h.s_doc_category = l.s_doc_category) AS header_count,
           (SELECT count(*) FROM balance_rows b
            WHERE b.doc_no = l.pay_doc_no AND b.invoice_number = l.invoice_number
              AND b.s_doc_category = l.s_pay_doc_category AND b.s_acctno = l.s_acctno) AS balance_count
    FROM lines l
),
line_checks AS (
    SELECT *,
           c_discount - (c_amount - c_netamount) AS c_discount_diff, discount - (amount - netamount) AS discount_diff,
           concat_ws(',', if(abs(c_discount_diff) > 0.05, 'C_DISCOUNT_EQ_C_AMOUNT_MINUS_C_NETAMOUNT', NULL),
                     if(abs(discount_diff) > 0.05, 'DISCOUNT_EQ_AMOUNT_MINUS_NETAMOUNT', NULL),
                     if(abs(c_amount::DOUBLE / nullif(amount, 0) - c_netamount::DOUBLE / nullif(netamount, 0)) > 1e-6,
                        'LINE_FACTOR_AMOUNT_VS_NETAMOUNT', NULL)) AS broken,
           concat_ws(' | ', if(header_count = 0, 'MISSING_CHECK_HDR', NULL), if(header_count > 1, 'CHECK_HDR_NOT_UNIQUE', NULL),
                     if(balance_count = 0, 'MISSING_ARAP', NULL), if(balance_count > 1, 'ARAP_NOT_UNIQUE', NULL),
                     'LINE_AMOUNT_MISMATCH:' || nullif(broken, '')) AS errors
    FROM line_links
),
line_sums AS (
    SELECT doc_no, s_doc_category, count(line) AS line_count, count(*) FILTER (s_pay_doc_category = 'IV') AS iv_lines,
           bool_or(s_pay_doc_category <> 'IV') AS non_iv,
           array_to_string(list_sort(list(DISTINCT coalesce(nullif(s_pay_doc_category, ''), '<BLANK>'))), ',') AS categories,
           sum(coalesce(COLUMNS('^((c_)?(amount|netamount|discount))$'), 0)) AS "sum_\1"
    FROM line_text GROUP BY doc_no, s_doc_category
),
header_checks AS (
    SELECT *,
           concat_ws(',', if(abs(applied - sum_amount) > 0.05, 'APPLIED', NULL),
                     if(abs(amount - sum_netamount) > 0.05, 'AMOUNT', NULL)) AS broken_base_sums,
           concat_ws(',', if(abs(netamount - amount) > 0.05, 'NETAMOUNT', NULL),
                     if(abs(discount - sum_discount) > 0.05, 'DISCOUNT', NULL),
                     if(abs(c_applied - sum_c_amount) > 0.05, 'C_APPLIED', NULL),
                     if(abs(c_amount - sum_c_netamount) > 0.05, 'C_AMOUNT', NULL),
                     if(abs(c_netamount - c_amount) > 0.05, 'C_NETAMOUNT', NULL),
                     if(abs(c_discount - sum_c_discount) > 0.05, 'C_DISCOUNT', NULL),
                     if(isfinite(account_factor) AND abs(account_factor - account_amount::DOUBLE / nullif(amount, 0)) > 1e-6,
                        'ACCOUNT_FACTOR', NULL),
                     if(isfinite(curency_factor) AND abs(curency_factor - c_amount::DOUBLE / nullif(amount, 0)) > 1e-6,
                        'CURENCY_FACTOR', NULL)) AS broken_others,
           CASE WHEN non_iv THEN 'OUT_OF_SCOPE'
                WHEN broken_others <> '' THEN 'MISMATCH'
                WHEN broken_base_sums = '' THEN 'MATCH'
                WHEN isfinite(curency_factor) AND abs(applied - coalesce(c_applied, 0) / nullif(curency_factor, 0)) <= 1e-6
                     AND abs(amount - coalesce(c_amount, 0) / nullif(curency_factor, 0)) <= 1e-6
                     THEN 'MATCH_WITHIN_FACTOR_PRECISION'
                ELSE 'MISMATCH' END AS status
    FROM headers LEFT JOIN line_sums USING (doc_no, s_doc_category)
),
balance_lines AS (
    SELECT b.row_id, l.* FROM balance_rows b
    JOIN lines l ON b.doc_no = l.pay_doc_no AND b.invoice_number = l.invoice_number
                AND b.s_doc_category = l.s_pay_doc_category AND b.s_acctno = l.s_acctno
),
balance_checks AS (
    SELECT b.*, coalesce(line_count, 0) AS payment_line_count, paid_total - paid AS paid_diff, c_paid_total - c_paid AS c_paid_diff,
           CASE WHEN line_count IS NULL THEN 'NOT_TESTED'
                WHEN abs(paid_diff) <= 0.05 AND abs(c_paid_diff) <= 0.05 THEN 'MATCH'
                WHEN abs(paid_diff) <= 0.05 AND isfinite(curency_factor) AND abs(c_paid_diff) <= 0.05 * abs(curency_factor)
                     THEN 'MATCH_WITHIN_ROUNDING'
                ELSE 'REVIEW' END AS status
    FROM balance_rows b
    LEFT JOIN (SELECT row_id, count(line) AS line_count, sum(coalesce(netamount, 0)) AS paid, sum(coalesce(c_netamount, 0)) AS c_paid
               FROM balance_lines GROUP BY row_id) USING (row_id)
)
