WITH snapshots AS (
    SELECT s_doc_category AS doc_category, s_doc_type AS doc_type, companyno, division_key, list(s_snapshot_label) AS labels,
           max(counter) FILTER (s_snapshot_label = 'BEFORE') AS counter_before,
           max(counter) FILTER (s_snapshot_label = 'AFTER') AS counter_after
    FROM counter_rows WHERE s_snapshot_label IN ('BEFORE', 'AFTER') GROUP BY ALL
)
SELECT doc_category, doc_type, companyno, division_key,
       CASE WHEN 'BEFORE' NOT IN labels THEN 'ADDED' WHEN 'AFTER' NOT IN labels THEN 'REMOVED'
            WHEN counter_before IS DISTINCT FROM counter_after THEN 'CHANGED' END AS change_type,
       counter_before, counter_after, counter_after - counter_before AS counter_delta
FROM snapshots WHERE change_type IS NOT NULL
