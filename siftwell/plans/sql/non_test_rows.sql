-- Household rows that are not test interviews; null names are kept.
WITH h AS (
    SELECT row_number() OVER (ORDER BY t, CAST(row_index AS BIGINT), uuid) AS id, * EXCLUDE (t, row_index)
    FROM (
        SELECT 0 AS t, uuid, row_index, g_enum_name, g_enum_last_name FROM hh_cholera
        UNION ALL
        SELECT 1, uuid, row_index, g_enum_name, g_enum_last_name FROM hh_common
    )
)
SELECT id, uuid, g_enum_name, g_enum_last_name FROM h
WHERE NOT coalesce(g_enum_name = 'TEST', false)
  AND NOT coalesce(contains(g_enum_last_name, 'TEST'), false)
  AND NOT coalesce(contains(g_enum_last_name, 'Test'), false)
