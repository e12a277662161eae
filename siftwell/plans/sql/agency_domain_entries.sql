-- Log entries for agency answers that are missing, outside the agency list or 'other'.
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
flagged AS (
    SELECT * FROM h
    WHERE g_enum_agency IS NULL OR g_enum_agency = 'other' OR g_enum_agency NOT IN (
        SELECT name FROM form_choices WHERE list_name = 'enum_agency' AND form IN ('hh_cholera', 'hh_common')
    )
)
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, v.variable, 'The agency is missing, unlisted or given as other.' AS issue,
       CASE v.variable WHEN 'g_enum_agency' THEN g_enum_agency ELSE g_enum_agency_other END AS old_value,
       '' AS new_value, '2' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM flagged CROSS JOIN (VALUES ('g_enum_agency'), ('g_enum_agency_other')) AS v(variable)
