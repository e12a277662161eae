-- Bilingual governorate and district names of each household row.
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
)
SELECT h.id, h.g_governorate, h.g_district, d.admin1Name_en, d.admin1Name_ar, d.admin2Name_en, d.admin2Name_ar, h.uuid
FROM h LEFT JOIN (
    SELECT DISTINCT admin2Pcode, admin2Name_ar, admin2Name_en, admin1Name_ar, admin1Name_en FROM admin_areas
) d ON h.g_district = d.admin2Pcode
