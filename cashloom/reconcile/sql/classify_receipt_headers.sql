SELECT doc_no, s_doc_category AS doc_category, line_count IS NOT NULL AS has_lines,
       concat_ws(',', nullif(broken_base_sums, ''), nullif(broken_others, '')) AS failed_checks, status
FROM header_checks
