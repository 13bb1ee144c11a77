WITH files AS (
    SELECT entity, drop_date, header_text, count(*) AS line_count, string_split(header_text, ',') AS names
    FROM csv_lines GROUP BY entity, drop_date, header_text
), compared AS (
    SELECT *, [name FOR name IN coalesce(declared, []) IF NOT list_contains(names, name)] AS lacking,
           [name FOR name IN names IF NOT list_contains(coalesce(declared, []), name)] AS surplus
    FROM files LEFT JOIN declared_fields USING (entity)
)
SELECT entity, drop_date, header_text, line_count,
       coalesce(array_to_string(lacking, ','), '') AS missing_fields,
       coalesce(array_to_string(surplus, ','), '') AS extra_fields,
       CASE WHEN declared IS NULL THEN 'unknown_entity' WHEN len(lacking) > 0 THEN 'missing'
            WHEN len(surplus) > 0 THEN 'extra' WHEN names <> declared THEN 'reordered' ELSE 'ok' END AS verdict
FROM compared
