-- English label of each household's water source within the merged water_source list.
WITH h AS (
    SELECT row_number() OVER (ORDER BY t, CAST(row_index AS BIGINT), uuid) AS id, * EXCLUDE (t, row_index)
    FROM (
        SELECT 0 AS t, 'cholera' AS tool, uuid, row_index, row_index AS "index", "end", date_survey,
               g_enum_agency, g_enum_name, g_enum_last_name, g_governorate, g_district, g_sub_district,
               Chol_HH_water_source AS water_source, Chol_HH_access_issues AS access_issues,
               Chol_HH_hh_number AS hh_number
        FROM hh_cholera
        UNION ALL
        SELECT 1, 'common', uuid, row_index, row_index, "end", date_survey,
               g_enum_agency, g_enum_name, g_enum_last_name, g_governorate, g_district, g_sub_district,
               Comm_HH_water_source, Comm_HH_access_issues, Comm_HH_hh_number
        FROM hh_common
    )
),
choices AS (
    SELECT name, label_english FROM (
        SELECT *, row_number() OVER (
            PARTITION BY list_name, name ORDER BY CASE form WHEN 'hh_cholera' THEN 0 ELSE 1 END, row_no
        ) AS r
        FROM form_choices WHERE form IN ('hh_cholera', 'hh_common') AND list_name = 'water_source'
    ) WHERE r = 1
)
SELECT h.id, h.water_source, c.label_english AS water_source_label
FROM h LEFT JOIN choices c ON h.water_source = c.name
