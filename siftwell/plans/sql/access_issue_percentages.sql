-- Water access shares per district as percentages rounded half to even to 4 places.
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
SELECT dependent_var, dependent_var_value, independent_var, independent_var_value, n,
       CAST(round_even(CAST(numbers * 100 AS DECIMAL(38, 10)), 4) AS DOUBLE) AS numbers,
       CAST(round_even(CAST(se * 100 AS DECIMAL(38, 10)), 4) AS DOUBLE) AS se,
       CAST(round_even(CAST(min * 100 AS DECIMAL(38, 10)), 4) AS DOUBLE) AS min,
       CAST(round_even(CAST(max * 100 AS DECIMAL(38, 10)), 4) AS DOUBLE) AS max
FROM (
    SELECT 'access_issues' AS dependent_var, a AS dependent_var_value, 'g_district' AS independent_var,
           d AS independent_var_value, n, p AS numbers, se,
           greatest(0.0, p - 1.959964 * se) AS min, least(1.0, p + 1.959964 * se) AS max
    FROM (
        SELECT d, a, n, p, sqrt(p * (1 - p) / n) AS se FROM (
            SELECT d, a, sum(k) OVER (PARTITION BY d) AS n, k / sum(k) OVER (PARTITION BY d) AS p FROM (
                SELECT g_district AS d, access_issues AS a, count(*) AS k FROM h
                WHERE coalesce(g_district, '') NOT IN ('', 'NA') AND coalesce(access_issues, '') NOT IN ('', 'NA')
                GROUP BY 1, 2
            )
        )
    )
)
