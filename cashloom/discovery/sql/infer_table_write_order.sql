WITH times(table_pair, first_time, second_time) AS (
    SELECT 'HEADER_LINE', min(h.added_dte), min(l.added_dte)
    FROM headers h JOIN line_text l USING (doc_no, s_doc_category) GROUP BY doc_no, s_doc_category
    UNION ALL
    SELECT 'LINE_BALANCE', max(l.added_dte), max(b.updated_dte)
    FROM balance_lines l JOIN balance_rows b USING (row_id) GROUP BY b.doc_no, b.invoice_number, b.s_doc_category, b.s_acctno
    UNION ALL
    SELECT unnest(['HEADER_LINE', 'LINE_BALANCE']), NULL, NULL
)
SELECT table_pair, count(*) FILTER (first_time < second_time) AS first_earlier, count(*) FILTER (first_time = second_time) AS same_time,
       count(*) FILTER (first_time > second_time) AS second_earlier,
       count(*) FILTER (abs(epoch_us(first_time) - epoch_us(second_time)) <= 120000000) AS within_two_minutes
FROM times GROUP BY table_pair
