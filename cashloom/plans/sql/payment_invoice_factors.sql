SELECT input_row, base_currency, invoice_currency, factor, factor_source, factor_date FROM converted WHERE i IS NOT NULL
