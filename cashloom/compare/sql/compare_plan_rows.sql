SELECT * FROM row_checks
