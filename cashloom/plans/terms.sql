-- The terms of planning. a is a payment's invoice and i its invoice header, each null as a whole if there is none.
paid AS MATERIALIZED (
    SELECT p.*, CASE WHEN a.doc_no IS NOT NULL THEN a END AS a, CASE WHEN i.doc_no IS NOT NULL THEN i END AS i,
           (SELECT count(*) FROM invoice_rows r
            WHERE r.invoice_number = p.invoice_number AND r.s_acctno = p.s_acctno AND r.invoice_number <> '') AS match_count,
           (SELECT count(*) FROM inv_hdr r WHERE r.doc_no = a.doc_no) AS inv_hdr_count
    FROM pays p
    LEFT JOIN only_invoices a ON a.invoice_number = p.invoice_number AND a.s_acctno = p.s_acctno
    LEFT JOIN only_inv_hdr i ON i.doc_no = a.doc_no
),
receipt_values AS (
    SELECT grp, min(input_row) AS first_row, count(*) AS payment_count,
           arg_min(s_bank_id, input_row) FILTER (s_bank_id <> '') AS bank_id,
           regexp_replace(upper(arg_min(s_account_currency, input_row) FILTER (s_account_currency <> '')), '^RMB$', 'CNY') AS currency,
           arg_min(check_date, input_row) AS check_date,
           arg_min(s_acctno, input_row) FILTER (s_acctno <> '') AS acctno,
           arg_min(s_note, input_row) FILTER (s_note <> '') AS note,
           count(DISTINCT nullif(s_bank_id, '')) AS banks, count(DISTINCT nullif(s_account_currency, '')) AS currencies,
           count(DISTINCT check_date) AS dates, count(DISTINCT nullif(s_acctno, '')) AS accounts,
           count(DISTINCT nullif(s_note, '')) AS notes,
           coalesce(min(nullif(a.s_curency_base, '')), 'USD') AS home_currency,
           arg_min(trim(a.subc, $WS), input_row) AS subc, count(DISTINCT trim(a.subc, $WS)) AS subcs,
           arg_min(a.companyno, input_row) AS companyno, count(DISTINCT a.companyno) AS companies,
           arg_min(trim(a.division, $WS), input_row) AS division, arg_min(trim(a.depart, $WS), input_row) AS depart
    FROM paid GROUP BY grp
),
receipts AS MATERIALIZED (
    SELECT r.*, b AS bank,
           (SELECT count(*) FROM bank_rows x
            WHERE x.s_bank_id = coalesce(r.bank_id, '') AND x.s_curency_base = coalesce(r.currency, '')) AS bank_count,
           CASE WHEN home_currency = currency THEN 1 ELSE rates.factor END AS account_factor,
           rates.factor_date AS account_factor_date,
           CASE WHEN trim(b.division, $WS) <> '' THEN trim(b.division, $WS)
                WHEN r.division = '' THEN '<BLANK>' ELSE coalesce(r.division, '<NULL>') END AS scope_division,
           coalesce(c.row_count, 0) AS customer_count, coalesce(c.name_count, 0) AS name_count,
           CASE WHEN c.name_count = 1 THEN c.name END AS payee
    FROM receipt_values r
    LEFT JOIN (SELECT * FROM bank_rows QUALIFY count(*) OVER (PARTITION BY s_bank_id, s_curency_base) = 1) b
           ON b.s_bank_id = coalesce(r.bank_id, '') AND b.s_curency_base = coalesce(r.currency, '')
    LEFT JOIN rates ON fr_code = home_currency AND to_code = currency
    LEFT JOIN (SELECT s_acctno, s_subc, count(*) AS row_count, count(DISTINCT nullif(s_name, '')) AS name_count, max(s_name) AS name
               FROM customer_rows GROUP BY ALL) c ON c.s_acctno = coalesce(r.acctno, '') AND c.s_subc = coalesce(r.subc, '')
),
converted AS MATERIALIZED (
    SELECT p.*,
           CASE WHEN base_currency = invoice_currency THEN 'SAME_CURRENCY_PAIR'
                WHEN isfinite(i.curency_factor) AND i.curency_factor <> 0 THEN 'INV_HDR'
                WHEN isfinite(a.curency_factor) AND a.curency_factor <> 0 THEN 'ARAP'
                WHEN rates.factor IS NOT NULL THEN 'TBLCONV_FALLBACK:LOOKUP' ELSE 'TBLCONV_FALLBACK:NO_RATE' END AS factor_source,
           CASE factor_source WHEN 'SAME_CURRENCY_PAIR' THEN 1 WHEN 'INV_HDR' THEN i.curency_factor
                              WHEN 'ARAP' THEN a.curency_factor ELSE rates.factor END AS factor,
           CASE factor_source WHEN 'SAME_CURRENCY_PAIR' THEN coalesce(i.curency_date, a.curency_date)
                              WHEN 'INV_HDR' THEN i.curency_date WHEN 'ARAP' THEN a.curency_date
                              ELSE rates.factor_date END AS factor_date
    FROM (SELECT paid.*, r.first_row, r.account_factor, r.currency, r.check_date AS receipt_date,
                 coalesce(nullif(i.s_curency_base, ''), nullif(a.s_curency_base, ''), home_currency) AS base_currency,
                 coalesce(nullif(i.s_curency_conv, ''), nullif(a.s_curency_conv, ''), base_currency) AS invoice_currency
          FROM paid JOIN receipts r USING (grp)) p
    LEFT JOIN rates ON fr_code = base_currency AND to_code = invoice_currency
),
accepted AS (
    SELECT *, round(c_paid_amount / factor, 12) AS netamount, round(i.c_doc_total / factor, 12) AS amount
    FROM converted
    WHERE c_paid_amount IS NOT NULL AND i.doc_total IS NOT NULL AND i.c_doc_total IS NOT NULL
      AND factor IS NOT NULL AND account_factor IS NOT NULL
),
receipt_sums AS (
    SELECT r.grp, count(p.grp) AS line_count,
           coalesce(sum(i.c_doc_total), 0) AS c_applied, coalesce(sum(c_paid_amount), 0) AS c_amount,
           coalesce(fsum(p.amount), 0) AS applied, coalesce(fsum(netamount), 0) AS amount,
           min(base_currency) AS least_base, count(DISTINCT base_currency) AS bases,
           min(invoice_currency) AS least_conv, count(DISTINCT invoice_currency) AS convs,
           count(DISTINCT round(factor, 9)) AS factor_count, min(round(factor, 9)) AS least_factor
    FROM receipts r LEFT JOIN accepted p USING (grp) GROUP BY r.grp
),
served AS (
    SELECT *, count(*) FILTER (role <> 'R2_LINE_NO') OVER (PARTITION BY grp) = 4 AS numbered
    FROM (SELECT grp, first_row, scope_division, c.* FROM receipts r JOIN counters c USING (companyno)
          WHERE division_key = scope_division
             OR (division_key IN ('<NULL>', '<BLANK>') AND scope_division IN ('<NULL>', '<BLANK>'))
          QUALIFY row_number() OVER (PARTITION BY grp, role ORDER BY division_key <> scope_division) = 1)
    WHERE NOT conflicting
)
