SELECT doc_no, s_doc_category AS doc_category, line, errors FROM line_checks WHERE errors <> ''
