-- Both cases are spelled out, since (?i) would also take the Kelvin sign for a k and the long s for an s.
WITH kinds(rank, kind, pattern, value_group, min_length) AS (
    VALUES (0, 'assign',
            '([Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]'
                || '|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2, 6),
           (1, 'access', 'AKIA[A-Z0-9]+', 0, 20),
           (2, 'hex', '[0-9a-f]+', 0, 24)
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS body FROM documents
), matches AS (
    SELECT place, rank, kind, min_length, generate_subscripts(gaps, 1) AS ordinal, unnest(gaps) AS gap,
           unnest(regexp_extract_all(body, pattern)) AS whole,
           unnest(regexp_extract_all(body, pattern, value_group)) AS value
    FROM (SELECT *, regexp_split_to_array(body, pattern) AS gaps FROM texts, kinds)
), spans AS (
    SELECT place, rank, kind,
           sum(length(gap) + length(whole)) OVER (PARTITION BY place, rank ORDER BY ordinal) AS stop,
           stop - length(whole) AS start
    FROM matches
    QUALIFY length(value) >= min_length
)
SELECT doc_id,
       count(*) FILTER (kind = 'assign') AS n_assign,
       count(*) FILTER (kind = 'access') AS n_access,
       count(*) FILTER (kind = 'hex') AS n_hex,
       sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, rank), '')) AS base_sha256
FROM texts LEFT JOIN spans USING (place)
GROUP BY place, doc_id
