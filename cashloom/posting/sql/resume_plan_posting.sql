SELECT plan_row_id, p.sheet, doc_no, line, stored_count,
       CASE WHEN doc_no IS NULL OR (s.sheet = 'CHECK_LINE' AND line IS NULL) THEN 'REJECTED'
            WHEN stored_count > 0 THEN 'ALREADY_STORED'
            WHEN row_number() OVER (PARTITION BY s.sheet, doc_no, if(s.sheet = 'CHECK_LINE', line, 0) ORDER BY plan_row_id) > 1
                 THEN 'DUPLICATE'
            ELSE 'INSERTED' END AS action
FROM plan_rows p JOIN saved_rows s USING (plan_row_id)
WHERE s.sheet <> 'ARAP_UPDATE'
