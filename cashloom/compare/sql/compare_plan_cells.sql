SELECT plan_row_id, sheet, column_name, output_state, stored_state, status FROM cell_checks
