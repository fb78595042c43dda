WITH RECURSIVE base_tables AS (
    SELECT object_id, min(concat(trim(schema_name, $WS), '.', trim(name, $WS))) AS table_name
    FROM catalog WHERE kind = 'OBJECT' AND trim(object_type, $WS) = 'U' AND object_id IS NOT NULL GROUP BY object_id
),
needs AS (
    SELECT DISTINCT object_id AS child, ref_object_id AS parent FROM catalog
    WHERE kind = 'FOREIGN_KEY' AND child <> parent
      AND child IN (SELECT object_id FROM base_tables) AND parent IN (SELECT object_id FROM base_tables)
),
reach AS (FROM needs UNION SELECT r.child, n.parent FROM reach r JOIN needs n ON n.child = r.parent),
blocked AS (SELECT child FROM reach WHERE parent IN (SELECT child FROM reach WHERE child = parent)),
levels AS (
    SELECT object_id, 0 AS level FROM base_tables WHERE object_id NOT IN (FROM blocked)
    UNION SELECT child, level + 1 FROM levels JOIN needs ON parent = object_id WHERE child NOT IN (FROM blocked)
)
SELECT object_id, table_name, (SELECT max(level) FROM levels l WHERE l.object_id = t.object_id) AS write_level,
       (SELECT count(*) FROM reach WHERE child = t.object_id AND parent <> child) AS ancestor_count
FROM base_tables t
