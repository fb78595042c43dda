WITH entries AS (
    SELECT grp, input_row,
           if(currency = invoice_currency, 'PAYMENT_EQUALS_INVOICE_CURRENCY', 'PAYMENT_DIFFERS_FROM_INVOICE_CURRENCY') AS mode,
           format('PAY_DOC_NO_DERIVED={}:PAY_USER_DOC_INPUT={},BASE={},INVOICE_CURRENCY={},MODE={}',
                  a.doc_no, invoice_number, base_currency, invoice_currency, mode) AS entry
    FROM accepted
)
SELECT grp AS input_hdr_group_id, coalesce(string_agg(entry, ' | ' ORDER BY input_row), '') AS trace,
       coalesce(string_agg(DISTINCT mode, ',' ORDER BY mode), '') AS conversion_modes
FROM receipts LEFT JOIN entries USING (grp)
GROUP BY grp
