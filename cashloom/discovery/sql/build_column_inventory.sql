SELECT o.schema_name, o.name AS object_name, o.type_desc AS object_type, c.name AS column_name, c.column_id AS column_position,
       t.name AS data_type,
       if(c.max_length = -1, 'MAX', (c.max_length // if(trim(t.name, $WS) IN ('nchar', 'nvarchar'), 2, 1))::VARCHAR) AS max_length,
       coalesce(d.definition, x.definition) AS definition,
       p.entry_id IS NOT NULL AS is_primary_key, f.entry_id IS NOT NULL AS is_foreign_key,
       ro.schema_name AS fk_schema, ro.name AS fk_table, rc.name AS fk_column
FROM catalog c
JOIN catalog o ON o.kind = 'OBJECT' AND o.object_id = c.object_id AND trim(o.object_type, $WS) IN ('U', 'V')
JOIN catalog t ON t.kind = 'TYPE' AND t.type_id = c.type_id
LEFT JOIN catalog d ON d.kind = 'DEFAULT' AND d.object_id = c.object_id AND d.column_id = c.column_id
LEFT JOIN catalog x ON x.kind = 'COMPUTED' AND x.object_id = c.object_id AND x.column_id = c.column_id
LEFT JOIN catalog p ON p.kind = 'INDEX_COLUMN' AND p.is_primary_key AND p.object_id = c.object_id AND p.column_id = c.column_id
LEFT JOIN catalog f ON f.kind = 'FOREIGN_KEY' AND f.object_id = c.object_id AND f.column_id = c.column_id
LEFT JOIN catalog ro ON ro.kind = 'OBJECT' AND ro.object_id = f.ref_object_id
LEFT JOIN catalog rc ON rc.kind = 'COLUMN' AND rc.object_id = f.ref_object_id AND rc.column_id = f.ref_column_id
WHERE c.kind = 'COLUMN'
