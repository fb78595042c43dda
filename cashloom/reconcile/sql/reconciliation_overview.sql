SELECT area, gating, count(*) AS total,
       count(*) FILTER (status = 'MATCH') AS match,
       count(*) FILTER (status = 'MATCH_WITHIN_FACTOR_PRECISION') AS match_within_factor_precision,
       count(*) FILTER (status = 'MATCH_WITHIN_ROUNDING') AS match_within_rounding,
       count(*) FILTER (status = 'MISMATCH') AS mismatch,
       count(*) FILTER (status = 'REVIEW') AS review,
       count(*) FILTER (status = 'OUT_OF_SCOPE') AS out_of_scope,
       count(*) FILTER (status = 'NOT_TESTED') AS not_tested
FROM (SELECT 'CHECK_LINE_CORE' AS area, 'YES' AS gating, if(errors = '', 'MATCH', 'MISMATCH') AS status FROM line_checks
      UNION ALL SELECT 'CHECK_HDR_CORE', 'YES', status FROM header_checks
      UNION ALL SELECT 'ARAP_CUMULATIVE_DIAGNOSTIC', 'NO', status FROM balance_checks)
GROUP BY area, gating
