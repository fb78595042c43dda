WITH faults AS (
    SELECT doc_no, count(*) AS line_count, sum(COLUMNS('^((c_)?(amount|netamount|discount))$')) AS "sum_\1",
           concat_ws(',',
               if(bool_and(is_iv), NULL, 'NON_IV_LINES'),
               if(bool_and(is_safe), NULL, 'INVOICE_NOT_DERIVABLE'),
               if(bool_and(has_customer), NULL, 'NO_CUSTOMER_NAME'),
               if(count(DISTINCT invoice_subc) = 1
                  AND count(DISTINCT regexp_replace(upper(trim(base, $WS)), '^RMB$', 'CNY')) = 1
                  AND count(DISTINCT regexp_replace(upper(trim(conv, $WS)), '^RMB$', 'CNY')) = 1,
                  NULL, 'MIXED_INVOICES'),
               if(min(coalesce(c_netamount, 0)) > 0, NULL, 'PAYMENT_NOT_POSITIVE'),
               if(max(len([x FOR x IN adjustments IF x <> 0])) = 0, NULL, 'ADJUSTMENTS_USED'),
               if(bool_and(factor IS NOT NULL
                           AND coalesce(abs(c_amount - amount * factor), 0) <= 0.05
                           AND coalesce(abs(c_netamount - netamount * factor), 0) <= 0.05
                           AND coalesce(abs(c_discount - c_amount + c_netamount), 0) <= 0.05
                           AND coalesce(abs(discount - amount + netamount), 0) <= 0.05),
                  NULL, 'LINE_FORMULAS')) AS of_lines
    FROM (SELECT *, list_value(*COLUMNS('^(c_)?([a-z]+_discrepancy|orig_[a-z]+)$')) AS adjustments FROM past_lines)
    GROUP BY doc_no
)
SELECT doc_no, check_date, line_count,
       concat_ws(',', if(has_bank_account, NULL, 'NO_BANK_ACCOUNT'), nullif(of_lines, ''),
                 if(abs(applied - sum_amount) <= 0.05 AND abs(amount - sum_netamount) <= 0.05
                    AND abs(discount - sum_discount) <= 0.05 AND abs(c_applied - sum_c_amount) <= 0.05
                    AND abs(c_amount - sum_c_netamount) <= 0.05 AND abs(c_discount - sum_c_discount) <= 0.05,
                    NULL, 'HEADER_TOTALS')) AS exclusions
FROM past_headers JOIN faults USING (doc_no)
WHERE exclusions <> ''
