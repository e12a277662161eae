-- District taken from the sub-district code when it contains the governorate.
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
SELECT id, uuid, g_governorate, g_sub_district,
       CASE WHEN g_sub_district IS NOT NULL AND g_governorate IS NOT NULL AND contains(g_sub_district, g_governorate)
            THEN substr(g_sub_district, 1, 6) END AS district_code,
       CASE WHEN g_sub_district IS NOT NULL AND g_governorate IS NOT NULL AND contains(g_sub_district, g_governorate)
            THEN 'derived'
            WHEN contains(g_sub_district, 'YE') THEN 'mismatch' END AS outcome
FROM h
