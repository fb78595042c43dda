WITH waiting AS (
    SELECT coalesce(r.acctno, '') AS acctno, coalesce(subc, '') AS subc, payment_count,
           CASE WHEN coalesce(r.acctno, '') NOT IN (SELECT trim(acctno, $WS) FROM custvend) THEN 'UNKNOWN_ACCOUNT'
                WHEN coalesce(r.acctno, '') NOT IN (SELECT s_acctno FROM customer_rows) THEN 'NOT_A_CUSTOMER'
                WHEN customer_count = 0 THEN 'UNKNOWN_SUB_ACCOUNT'
                WHEN name_count = 0 THEN 'NO_NAME' ELSE 'SEVERAL_NAMES' END AS cause
    FROM receipts r
    WHERE payee IS NULL AND grp IN (SELECT grp FROM paid WHERE match_count = 1)
)
SELECT acctno, subc, cause, count(*) AS receipt_count, sum(payment_count)::BIGINT AS payment_count
FROM waiting GROUP BY acctno, subc, cause
