SELECT input_row, grp AS input_hdr_group_id, a.doc_no AS pay_doc_no, invoice_number, currency AS account_currency,
       base_currency, invoice_currency, factor, factor_source, factor_date,
       if(currency = invoice_currency, 'PAYMENT_EQUALS_INVOICE_CURRENCY', 'PAYMENT_DIFFERS_FROM_INVOICE_CURRENCY')
           AS conversion_mode,
       c_paid_amount AS c_netamount, netamount, round(netamount * account_factor, 12) AS account_amount,
       amount - i.doc_total AS doc_total_diff,
       a.paid_total AS paid_total_before, coalesce(a.paid_total, 0) + netamount AS paid_total_after,
       a.c_paid_total AS c_paid_total_before, coalesce(a.c_paid_total, 0) + c_paid_amount AS c_paid_total_after
FROM accepted
