-- The catalog's entries by kind.
catalog AS (SELECT *, trim(entry_kind, $WS) AS kind FROM catalog_entries)
