WITH adjustments AS (
    SELECT doc_no, s_doc_category AS doc_category, line,
           list_value(*COLUMNS('orig_|_discrepancy')) AS amounts,
           json_keys(to_json(struct_pack(*COLUMNS('orig_|_discrepancy')))) AS names
    FROM line_text
),
used AS (SELECT *, [upper(names[n]) FOR n IN range(1, 19) IF abs(amounts[n]) > 0.05] AS used FROM adjustments)
SELECT doc_no, doc_category, line, array_to_string(used, ',') AS fields, len(used)::INT AS field_count
FROM used WHERE len(used) > 0
