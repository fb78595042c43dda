SELECT invoice_number, s_acctno AS acctno, if(match_count > 1, 'ARAP_NOT_UNIQUE', 'INV_HDR_NOT_UNIQUE') AS problem,
       if(match_count > 1, match_count, inv_hdr_count) AS row_count, doc_nos,
       count(*) AS payment_count, count(DISTINCT grp) AS receipt_count
FROM paid
JOIN (SELECT invoice_number, s_acctno, array_to_string(list_sort(list(DISTINCT doc_no)), ',') AS doc_nos
      FROM invoice_rows GROUP BY invoice_number, s_acctno) USING (invoice_number, s_acctno)
WHERE match_count > 1 OR inv_hdr_count > 1
GROUP BY ALL
