-- Numeric answers whose logarithm lies more than three interquartile ranges beyond the quartiles of the logs.
WITH h AS (
    SELECT row_number() OVER (ORDER BY t, CAST(row_index AS BIGINT), uuid) AS id, * EXCLUDE (t, row_index)
    FROM (
        SELECT 0 AS t, 'cholera' AS tool, uuid, row_index, "end", date_survey, g_enum_agency, g_enum_agency_other, g_enum_name, g_enum_last_name, g_governorate, g_district, g_sub_district,
               Chol_HH_hh_number AS hh_number,
               Chol_HH_hh_member_infant AS hh_member_infant,
               Chol_HH_hh_member_child AS hh_member_child,
               Chol_HH_hh_member_adult AS hh_member_adult,
               Chol_HH_hh_member_elderly AS hh_member_elderly,
               Chol_HH_water_source AS water_source,
               Chol_HH_water_source_other AS water_source_other,
               Chol_HH_access_issues AS access_issues,
               Chol_HH_what_access_issues AS what_access_issues,
               Chol_HH_treat_drinking_water AS treat_drinking_water,
               Chol_HH_treatment_reason AS treatment_reason,
               Chol_HH_access_soap_issues AS access_soap_issues,
               Chol_HH_what_access_soap_issues AS what_access_soap_issues,
               Chol_HH_share_facility AS share_facility,
               Chol_HH_hh_share_facility AS hh_share_facility,
               CAST(NULL AS VARCHAR) AS difficulty_access2,
               Chol_HH_days_since_case AS days_since_case
        FROM hh_cholera
        UNION ALL
        SELECT 1 AS t, 'common' AS tool, uuid, row_index, "end", date_survey, g_enum_agency, g_enum_agency_other, g_enum_name, g_enum_last_name, g_governorate, g_district, g_sub_district,
               Comm_HH_hh_number AS hh_number,
               Comm_HH_hh_member_infant AS hh_member_infant,
               Comm_HH_hh_member_child AS hh_member_child,
               Comm_HH_hh_member_adult AS hh_member_adult,
               Comm_HH_hh_member_elderly AS hh_member_elderly,
               Comm_HH_water_source AS water_source,
               Comm_HH_water_source_other AS water_source_other,
               Comm_HH_access_issues AS access_issues,
               Comm_HH_what_access_issues AS what_access_issues,
               Comm_HH_treat_drinking_water AS treat_drinking_water,
               Comm_HH_treatment_reason AS treatment_reason,
               Comm_HH_access_soap_issues AS access_soap_issues,
               Comm_HH_what_access_soap_issues AS what_access_soap_issues,
               Comm_HH_share_facility AS share_facility,
               Comm_HH_hh_share_facility AS hh_share_facility,
               Comm_HH_difficulty_access2 AS difficulty_access2,
               CAST(NULL AS VARCHAR) AS days_since_case
        FROM hh_common
    )
),
cells AS (
    SELECT uuid, variable, old_value, ln(x) AS y FROM (
        SELECT uuid, variable, old_value,
               CASE WHEN regexp_full_match(trim(old_value, E' \t\n\r\f'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN CAST(trim(old_value, E' \t\n\r\f') AS DOUBLE) END AS x
        FROM (
        SELECT uuid, 'hh_number' AS variable, hh_number AS old_value FROM h
        UNION ALL SELECT uuid, 'hh_member_infant' AS variable, hh_member_infant AS old_value FROM h
        UNION ALL SELECT uuid, 'hh_member_child' AS variable, hh_member_child AS old_value FROM h
        UNION ALL SELECT uuid, 'hh_member_adult' AS variable, hh_member_adult AS old_value FROM h
        UNION ALL SELECT uuid, 'hh_member_elderly' AS variable, hh_member_elderly AS old_value FROM h
        UNION ALL SELECT uuid, 'hh_share_facility' AS variable, hh_share_facility AS old_value FROM h
        UNION ALL SELECT uuid, 'days_since_case' AS variable, days_since_case AS old_value FROM h
        )
    ) WHERE x > 0
),
fences AS (
    SELECT variable, q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (
    SELECT variable, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM cells
    GROUP BY variable HAVING count(y) >= 2
    )
)
SELECT uuid, variable, old_value FROM cells JOIN fences USING (variable) WHERE y < lo OR y > hi
