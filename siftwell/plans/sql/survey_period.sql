-- Survey date parsed from its first ten characters, with month start, name and year.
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
SELECT id, date_survey, d AS survey_date, date_trunc('month', d) AS survey_month,
       strftime(d, '%b') AS month_name, CAST(year(d) AS INTEGER) AS survey_year
FROM (
    SELECT id, date_survey,
           CASE WHEN regexp_full_match(substr(date_survey, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(date_survey, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM h
)
