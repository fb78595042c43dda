SELECT DISTINCT coalesce(trim(o.schema_name, $WS), '') AS schema_name, coalesce(trim(o.name, $WS), '') AS table_name,
       upper(trim(c.name, $WS)) AS audit_column
FROM catalog o JOIN catalog c USING (object_id)
WHERE o.kind = 'OBJECT' AND trim(o.object_type, $WS) = 'U' AND c.kind = 'COLUMN'
  AND audit_column IN ('ADDED_DTE', 'UPDATED_DTE') AND table_name NOT ILIKE 'sys%'
