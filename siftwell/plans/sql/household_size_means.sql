-- Mean household size per district with standard error and 95% interval.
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
SELECT 'hh_number' AS dependent_var, CAST(NULL AS VARCHAR) AS dependent_var_value, 'g_district' AS independent_var,
       d AS independent_var_value, n, m AS numbers, se, m - 1.959964 * se AS min, m + 1.959964 * se AS max
FROM (
    SELECT d, count(x) AS n, avg(x) AS m, CASE WHEN count(x) > 1 THEN stddev_samp(x) / sqrt(count(x)) END AS se
    FROM (
        SELECT g_district AS d,
               CASE WHEN regexp_full_match(trim(hh_number, E' \t\n\r\f'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                    THEN CAST(trim(hh_number, E' \t\n\r\f') AS DOUBLE) END AS x
        FROM h
    )
    WHERE x IS NOT NULL AND coalesce(d, '') NOT IN ('', 'NA')
    GROUP BY d
)
