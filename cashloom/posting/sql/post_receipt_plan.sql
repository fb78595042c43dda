WITH ready AS (
    SELECT grp FROM receipts JOIN receipt_sums USING (grp)
    WHERE line_count = payment_count AND banks = 1 AND currencies = 1 AND dates = 1 AND accounts = 1 AND notes <= 1
      AND bases = 1 AND convs = 1 AND companies = 1 AND subcs = 1 AND subc <> '' AND payee IS NOT NULL
      AND trim(bank.account_no, $WS) <> '' AND trim(bank.gl_code, $WS) <> ''
      AND grp IN (SELECT grp FROM served GROUP BY grp HAVING count(*) = 5)
      AND (factor_count = 1 OR (c_amount <> 0 AND abs(amount) > 0.05))
),
changes(table_name, rows_before, rows_inserted, rows_updated) AS (
    SELECT 'check_hdr', (SELECT count(*) FROM check_hdr), count(*), 0 FROM ready
    UNION ALL SELECT 'check_line', (SELECT count(*) FROM check_line), count(*), 0 FROM ready JOIN paid USING (grp)
    UNION ALL SELECT 'account_ar_ap', (SELECT count(*) FROM account_ar_ap), 0, count(DISTINCT a.row_id) FROM ready JOIN paid USING (grp)
    UNION ALL SELECT 'counterstbl', (SELECT count(*) FROM counterstbl), 0, count(*) FROM counter_rows
              SEMI JOIN (FROM served JOIN ready USING (grp)) USING (role, companyno, division_key)
              WHERE s_snapshot_label = 'LIVE'
)
SELECT *, rows_before + rows_inserted AS rows_after FROM changes
