WITH sound AS (
    SELECT doc_no, sum(COLUMNS('^((c_)?(amount|netamount|discount))$')) AS "sum_\1"
    FROM (SELECT *, list_value(*COLUMNS('^(c_)?([a-z]+_discrepancy|orig_[a-z]+)$')) AS adjustments FROM past_lines)
    GROUP BY doc_no
    HAVING bool_and(is_iv AND is_safe AND has_customer AND factor IS NOT NULL AND coalesce(c_netamount, 0) > 0
                    AND len([x FOR x IN adjustments IF x <> 0]) = 0
                    AND coalesce(abs(c_amount - amount * factor), 0) <= 0.05
                    AND coalesce(abs(c_netamount - netamount * factor), 0) <= 0.05
                    AND coalesce(abs(c_discount - c_amount + c_netamount), 0) <= 0.05
                    AND coalesce(abs(discount - amount + netamount), 0) <= 0.05)
       AND count(DISTINCT invoice_subc) = 1
       AND count(DISTINCT regexp_replace(upper(trim(base, $WS)), '^RMB$', 'CNY')) = 1
       AND count(DISTINCT regexp_replace(upper(trim(conv, $WS)), '^RMB$', 'CNY')) = 1
),
chosen AS (
    SELECT h.* FROM past_headers h JOIN sound USING (doc_no)
    WHERE has_bank_account AND abs(applied - sum_amount) <= 0.05 AND abs(amount - sum_netamount) <= 0.05
      AND abs(discount - sum_discount) <= 0.05 AND abs(c_applied - sum_c_amount) <= 0.05
      AND abs(c_amount - sum_c_netamount) <= 0.05 AND abs(c_discount - sum_c_discount) <= 0.05
    ORDER BY check_date DESC NULLS LAST, doc_no DESC LIMIT 500
)
SELECT 'HIST_HDR_' || doc_no AS input_hdr_group_id, rtrim(bank_id, $WS) AS bank_id, s_account_currency AS account_currency,
       l.c_netamount AS c_paid_amount, check_date, rtrim(pay_user_doc, $WS) AS pay_user_doc, rtrim(l.acctno, $WS) AS acctno,
       coalesce(nullif(rtrim(gl_code_disc, $WS), ''), '750201-00') AS gl_code_disc, nullif(rtrim(note, $WS), '') AS note
FROM chosen JOIN past_lines l USING (doc_no)
