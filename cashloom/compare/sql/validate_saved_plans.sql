WITH cells AS (
    SELECT plan_row_id, trim(cell.name, $WS) AS name,
           CASE WHEN coalesce(trim(cell.state, $WS), '') NOT IN ('NULL', 'BLANK') THEN nullif(trim(cell.value, $WS), '') END AS text,
           CASE WHEN regexp_full_match(text, '-?[0-9]{1,16}(\.[0-9]{1,12})?') THEN try_cast(text AS DECIMAL(28, 12)) END AS number,
           CASE WHEN name IN ('CHECK_DATE', 'ADDED_DTE')
                THEN regexp_full_match(text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                     AND try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
                WHEN regexp_matches(name, '(AMOUNT|APPLIED|FACTOR|DOC_STATUS|CHECK_COUNTER)$') THEN number IS NOT NULL
                ELSE text IS NOT NULL END AS present
    FROM (SELECT plan_row_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM plan_rows)
    QUALIFY place = min(place) OVER (PARTITION BY plan_row_id, name)),
fields AS (
    SELECT plan_row_id, trim(sheet, $WS) AS kind, trim(plan_file, $WS) AS file, doc_no,
           list_append(list(name) FILTER (present), if(doc_no IS NULL, '', 'DOC_NO')) AS given,
           map_from_entries(list((name, number)) FILTER (name IS NOT NULL AND number IS NOT NULL)) AS v
    FROM plan_rows LEFT JOIN cells USING (plan_row_id) GROUP BY plan_row_id, sheet, plan_file, doc_no),
sums AS (
    SELECT file, doc_no, count(*) AS line_count, sum(v['AMOUNT']) AS applied, sum(v['NETAMOUNT']) AS amount,
           sum(v['DISCOUNT']) AS discount, sum(v['C_AMOUNT']) AS c_applied, sum(v['C_NETAMOUNT']) AS c_amount,
           sum(v['C_DISCOUNT']) AS c_discount
    FROM fields WHERE kind = 'CHECK_LINE' GROUP BY ALL),
joined AS (
    SELECT plan_row_id, doc_no, given, v, coalesce(COLUMNS('^(line_count|(c_)?(applied|amount|discount))$'), 0)
    FROM fields LEFT JOIN sums USING (file, doc_no) WHERE kind = 'CHECK_HDR'),
expected AS (
    SELECT *, MAP {'APPLIED': applied, 'AMOUNT': amount, 'NETAMOUNT': coalesce(v['AMOUNT'], 0), 'DISCOUNT': discount,
                   'C_APPLIED': c_applied, 'C_AMOUNT': c_amount, 'C_NETAMOUNT': coalesce(v['C_AMOUNT'], 0),
                   'C_DISCOUNT': c_discount} AS amounts,
           CASE WHEN abs(v['AMOUNT']) > 0.05 THEN MAP {'ACCOUNT_FACTOR': coalesce(v['ACCOUNT_AMOUNT'], 0) / v['AMOUNT'],
                                                       'CURENCY_FACTOR': coalesce(v['C_AMOUNT'], 0) / v['AMOUNT']} END AS factors
    FROM joined)
SELECT plan_row_id, doc_no, line_count,
       coalesce(array_to_string([name FOR name IN [
           'DOC_NO', 'DOC_TYPE', 'DOC_CATEGORY', 'CHECK_NO', 'DOC_STATUS', 'CHECK_COUNTER', 'BANK_ID', 'ACCOUNT_NO', 'ACCTNO',
           'SUBC', 'CHECK_DATE', 'PAYEE', 'GL_CODE', 'COMPANY', 'CURENCY_BASE', 'CURENCY_CONV', 'CURENCY_FACTOR', 'AMOUNT',
           'APPLIED', 'C_AMOUNT', 'C_APPLIED', 'ACCOUNT_CURRENCY', 'ACCOUNT_AMOUNT', 'ACCOUNT_FACTOR', 'ADDED_USR', 'ADDED_DTE'
       ] IF NOT list_contains(given, name)], ','), '') AS missing_fields,
       v['APPLIED'] - applied AS applied_diff, v['AMOUNT'] - amount AS amount_diff, v['DISCOUNT'] - discount AS discount_diff,
       v['C_APPLIED'] - c_applied AS c_applied_diff, v['C_AMOUNT'] - c_amount AS c_amount_diff,
       v['C_DISCOUNT'] - c_discount AS c_discount_diff,
       coalesce(array_to_string(list_concat(
           [name FOR name IN map_keys(amounts) IF abs(coalesce(v[name], 0) - amounts[name]) > 0.05],
           [name FOR name IN map_keys(factors) IF abs(coalesce(v[name], 0) - factors[name]) > 1e-6]), ','), '') AS failed_checks,
       if(missing_fields = '' AND failed_checks = '', 'PASS', 'FAIL') AS status
FROM expected
