WITH missing AS (
    SELECT grp, factor_count <> 1 AND abs(amount) <= 0.05 AS no_factor,
           unnest(if(grp IN (SELECT grp FROM served WHERE numbered), [], ['DOC_NO', 'CHECK_NO', 'CHECK_COUNTER']) || [
               if(bank_id IS NULL, 'BANK_ID', NULL), if(acctno IS NULL, 'ACCTNO', NULL),
               if(currency IS NULL, 'ACCOUNT_CURRENCY', NULL),
               if(trim(bank.account_no, $WS) <> '', NULL, 'ACCOUNT_NO'), if(trim(bank.gl_code, $WS) <> '', NULL, 'GL_CODE'),
               if(trim(bank.company, $WS) <> '' OR companyno IS NOT NULL, NULL, 'COMPANY'),
               if(subc <> '', NULL, 'SUBC'), if(payee IS NULL, 'PAYEE', NULL),
               if(account_factor IS NULL, 'ACCOUNT_FACTOR', NULL), if(no_factor, 'CURENCY_FACTOR', NULL)]) AS field_name
    FROM receipts JOIN receipt_sums USING (grp)
)
SELECT grp AS input_hdr_group_id, field_name,
       CASE WHEN field_name = 'PAYEE' THEN 'REFERENCE' WHEN no_factor AND field_name LIKE '%FACTOR' THEN 'OUT_OF_SCOPE'
            ELSE 'CORE' END AS route
FROM missing WHERE field_name IS NOT NULL
