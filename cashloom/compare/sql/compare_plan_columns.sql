SELECT sheet, column_name, count(*) FILTER (status = 'MATCH') AS match_cells, count(*) FILTER (status = 'MISMATCH') AS mismatch_cells,
       count(*) FILTER (status = 'EMPTY_STATE_UNKNOWN') AS empty_state_unknown_cells,
       count(*) FILTER (status = 'OUTPUT_ONLY_COLUMN') AS output_only_column_cells,
       count(*) FILTER (status = 'ROW_NOT_FOUND') AS row_not_found_cells,
       count(*) FILTER (status = 'ROW_NOT_UNIQUE') AS row_not_unique_cells
FROM cell_checks GROUP BY sheet, column_name
