-- Per district: rows, governorates, sorted agencies and the earliest survey month.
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
SELECT g_district, count(*) AS sample_size, count(DISTINCT g_governorate) AS n_governorates,
       coalesce(list_sort(list(DISTINCT g_enum_agency) FILTER (WHERE g_enum_agency IS NOT NULL)), []) AS agencies,
       CAST(len(coalesce(list(DISTINCT g_enum_agency) FILTER (WHERE g_enum_agency IS NOT NULL), [])) AS INTEGER) AS n_agencies,
       min(date_trunc('month', d)) AS survey_month, CAST(year(min(date_trunc('month', d))) AS INTEGER) AS survey_year
FROM (
    SELECT *, CASE WHEN regexp_full_match(substr(date_survey, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(substr(date_survey, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM h
)
WHERE g_district IS NOT NULL
GROUP BY g_district
