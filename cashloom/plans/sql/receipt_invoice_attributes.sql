SELECT grp AS input_hdr_group_id, matched_count, subc, companyno, subcs > 1 AS mixed_subc, companies > 1 AS mixed_companyno,
       coalesce(greatest(inv_state, arap_state), 1) AS curency_state,
       coalesce('MAX_' || nullif(concat_ws('+', if(inv_state IS NULL, NULL, 'INV_HDR'), if(arap_state IS NULL, NULL, 'ARAP')), ''),
                'DEFAULT_1') AS state_source
FROM receipt_values
JOIN (SELECT grp, count(a.doc_no) AS matched_count, max(i.curency_state) AS inv_state, max(a.curency_state) AS arap_state
      FROM paid GROUP BY grp) USING (grp)
