-- The ledger's terms over the raw tables. A column named s_<name> is <name> in standard form.
arap_text AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *,
           coalesce(trim(COLUMNS('^(doc_category|user_doc|acctno)$'), $WS), '') AS "s_\1",
           regexp_replace(upper(coalesce(trim(COLUMNS('^(curency_base|curency_conv)$'), $WS), '')), '^RMB$', 'CNY') AS "s_\1"
    FROM account_ar_ap
),
line_text AS (
    SELECT *, coalesce(trim(COLUMNS('^(doc_category|pay_user_doc|pay_doc_category|acctno)$'), $WS), '') AS "s_\1"
    FROM check_line
),
payment_text AS (
    SELECT *,
           coalesce(trim(COLUMNS('^(input_hdr_group_id|bank_id|account_currency|pay_user_doc|acctno|note)$'), $WS), '') AS "s_\1"
    FROM payments
    WHERE input_hdr_group_id IS NOT NULL AND pay_user_doc IS NOT NULL AND acctno IS NOT NULL
),
file_titles AS (
    SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines,
           [upper(trim(title, $WS)) FOR title IN string_split(lines[1], chr(9))] AS titles,
           CASE WHEN 'INPUT_HDR_GROUP_ID' IN titles THEN 'INPUT_HDR_GROUP_ID' ELSE 'RECEIPT_KEY' END AS group_title,
           CASE WHEN 'C_PAID_AMOUNT' IN titles THEN 'C_PAID_AMOUNT' ELSE 'C_PAID_TOTAL' END AS amount_title,
           coalesce(array_to_string([
               name FOR name IN ['ACCOUNT_CURRENCY', 'ACCTNO', 'BANK_ID', 'CHECK_DATE', 'C_PAID_AMOUNT',
                                 'GL_CODE_DISC', 'INPUT_HDR_GROUP_ID', 'PAY_USER_DOC']
               IF NOT list_contains(titles, CASE name WHEN 'INPUT_HDR_GROUP_ID' THEN group_title
                                                      WHEN 'C_PAID_AMOUNT' THEN amount_title ELSE name END)
           ], ','), '') AS missing_columns
    FROM upload_files
),
file_cells AS (
    SELECT file_id, line_no, trim(nullif(COLUMNS(* EXCLUDE (file_id, line_no)), ''), $WS)
    FROM (
        SELECT file_id, line_no::INT AS line_no,
               cells[list_position(titles, group_title)] AS input_hdr_group_id,
               cells[list_position(titles, 'BANK_ID')] AS bank_id,
               cells[list_position(titles, 'ACCOUNT_CURRENCY')] AS account_currency,
               cells[list_position(titles, amount_title)] AS amount_text,
               cells[list_position(titles, 'CHECK_DATE')] AS date_text,
               cells[list_position(titles, 'PAY_USER_DOC')] AS pay_user_doc,
               cells[list_position(titles, 'ACCTNO')] AS acctno,
               cells[list_position(titles, 'GL_CODE_DISC')] AS gl_code_disc,
               cells[list_position(titles, 'NOTE')] AS note
        FROM (SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), chr(9)) AS cells
              FROM file_titles)
        WHERE line_no > 1
    )
),
file_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(amount_text, '-?[0-9]{1,16}(\.[0-9]{1,12})?')
                THEN try_cast(amount_text AS DECIMAL(28, 12)) END AS c_paid_amount,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') AND date_text >= '0001'
                THEN try_strptime(date_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END AS check_date,
           coalesce((amount_text <> '' AND c_paid_amount IS NULL) OR (date_text <> '' AND check_date IS NULL), false) AS unreadable,
           input_hdr_group_id IS NOT NULL AND pay_user_doc IS NOT NULL AND acctno IS NOT NULL AS is_payment
    FROM file_cells
),
invoice_numbers AS (
    SELECT typed,
           CASE WHEN regexp_full_match(typed, '[0-9]+(\.0)?')
                THEN repeat('0', 8 - length(split_part(typed, '.', 1))) || split_part(typed, '.', 1)
                ELSE typed END AS invoice_number
    FROM (SELECT s_user_doc FROM arap_text UNION SELECT s_pay_user_doc FROM line_text
          UNION SELECT s_pay_user_doc FROM payment_text UNION SELECT pay_user_doc FROM file_cells) AS spellings(typed)
),
balance_rows AS (SELECT a.*, invoice_number FROM arap_text a JOIN invoice_numbers ON typed = s_user_doc WHERE coalesce(line, 0) = 0),
invoice_rows AS (SELECT * FROM balance_rows WHERE s_doc_category = 'IV'),
lines AS (SELECT l.*, invoice_number FROM line_text l JOIN invoice_numbers ON typed = s_pay_user_doc),
pays AS (SELECT p.*, s_input_hdr_group_id AS grp, invoice_number FROM payment_text p JOIN invoice_numbers ON typed = s_pay_user_doc),
headers AS (
    SELECT *, coalesce(trim(COLUMNS('^(doc_type|doc_category|check_no|bank_id|acctno|subc|company)$'), $WS), '') AS "s_\1",
           regexp_replace(upper(coalesce(trim(COLUMNS('^(account_currency|curency_base|curency_conv)$'), $WS), '')), '^RMB$', 'CNY') AS "s_\1",
           CASE WHEN division IS NULL THEN '<NULL>' ELSE coalesce(nullif(trim(division, $WS), ''), '<BLANK>') END AS division_key
    FROM check_hdr
),
standard_headers AS (SELECT * FROM headers WHERE s_doc_type = 'AR' AND s_doc_category = 'R2'),
only_invoices AS (
    SELECT * FROM invoice_rows WHERE invoice_number <> '' QUALIFY count(*) OVER (PARTITION BY invoice_number, s_acctno) = 1
),
only_inv_hdr AS (
    SELECT *, regexp_replace(upper(coalesce(trim(COLUMNS('^(curency_base|curency_conv)$'), $WS), '')), '^RMB$', 'CNY') AS "s_\1"
    FROM inv_hdr QUALIFY count(*) OVER (PARTITION BY doc_no) = 1
),
bank_rows AS (
    SELECT *, coalesce(trim(bank_id, $WS), '') AS s_bank_id,
           regexp_replace(upper(coalesce(trim(curency_base, $WS), '')), '^RMB$', 'CNY') AS s_curency_base
    FROM banks_accounts
),
customer_rows AS (
    SELECT *, coalesce(trim(COLUMNS('^(acctno|subc|name)$'), $WS), '') AS "s_\1" FROM custvend WHERE trim(cust_vend, $WS) = 'C'
),
rate_rows AS (
    SELECT *, regexp_replace(upper(coalesce(trim(COLUMNS('^(fr_code|to_code)$'), $WS), '')), '^RMB$', 'CNY') AS "s_\1" FROM tblconv
),
rates AS (
    SELECT s_fr_code AS fr_code, s_to_code AS to_code, factor, coalesce(convdate, added_dte) AS factor_date, tblconv_doc_no
    FROM rate_rows
    WHERE isfinite(factor) AND factor <> 0 AND s_fr_code <> '' AND s_to_code <> '' AND s_fr_code <> s_to_code
    QUALIFY row_number() OVER (PARTITION BY s_fr_code, s_to_code
                               ORDER BY added_dte DESC NULLS LAST, convdate DESC NULLS LAST, tblconv_doc_no DESC, factor DESC) = 1
),
counter_rows AS (
    SELECT *, coalesce(trim(COLUMNS('^(snapshot_label|doc_category|doc_type)$'), $WS), '') AS "s_\1",
           CASE trim(doc_category, $WS) || '/' || trim(doc_type, $WS)
                WHEN 'CHECK/D' THEN 'CHECK_DOC_NO' WHEN 'R2/D' THEN 'R2_CHECK_NO' WHEN 'ACRN/D' THEN 'ACRN_CHECK_COUNTER'
                WHEN 'BC/D' THEN 'BC_BATCH_NO' WHEN 'R2/L' THEN 'R2_LINE_NO' END AS role,
           CASE WHEN division IS NULL THEN '<NULL>' ELSE coalesce(nullif(trim(division, $WS), ''), '<BLANK>') END AS division_key
    FROM counterstbl
),
counters AS (
    SELECT role, companyno, division_key, count(DISTINCT coalesce(counter, 0)) > 1 AS conflicting,
           CASE WHEN NOT conflicting THEN max(coalesce(counter, 0)) END AS counter_value, count(*) AS source_row_count
    FROM counter_rows WHERE s_snapshot_label = 'LIVE' AND role IS NOT NULL GROUP BY role, companyno, division_key
),
used_numbers AS (
    SELECT 'CHECK_DOC_NO' AS role, s_company AS company, division_key, doc_no AS number FROM headers
    UNION SELECT 'ACRN_CHECK_COUNTER', s_company, division_key, check_counter FROM headers
    UNION SELECT 'BC_BATCH_NO', s_company, division_key, batch_no FROM headers
    UNION SELECT 'R2_CHECK_NO', s_company, division_key, try_cast(s_check_no AS BIGINT) FROM headers
          WHERE s_doc_category = 'R2' AND regexp_full_match(s_check_no, '[0-9]{1,18}')
    UNION SELECT 'R2_LINE_NO', companyno::VARCHAR,
                 CASE WHEN division IS NULL THEN '<NULL>' ELSE coalesce(nullif(trim(division, $WS), ''), '<BLANK>') END, line
          FROM line_text WHERE s_doc_category = 'R2'
)
