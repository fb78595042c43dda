SELECT grp AS input_hdr_group_id, bank_count AS match_count,
       trim(bank.account_no, $WS) AS account_no, trim(bank.gl_code, $WS) AS gl_code,
       if(trim(bank.company, $WS) <> '', trim(bank.company, $WS), companyno::VARCHAR) AS company,
       if(trim(bank.division, $WS) <> '' OR division IS NULL, trim(bank.division, $WS), division) AS division,
       if(trim(bank.depart, $WS) <> '' OR depart IS NULL, trim(bank.depart, $WS), depart) AS depart
FROM receipts
