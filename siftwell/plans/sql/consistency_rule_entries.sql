-- Cleaning-log entries of the household and key informant consistency rules.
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
k AS (
    SELECT 'cholera' AS tool, uuid, g_enum_agency, g_enum_agency_other, g_enum_name, g_enum_last_name, g_governorate, g_district, g_sub_district, w_wateraccess, w_watersmell AS w_waterneeds,
           h_soapaccess, h_have_soap, h_barsoap
    FROM ki_cholera
    UNION ALL
    SELECT 'common', uuid, g_enum_agency, g_enum_agency_other, g_enum_name, g_enum_last_name, g_governorate, g_district, g_sub_district, w_wateraccess, w_waterneeds, h_soapaccess, h_have_soap, h_barsoap
    FROM ki_common
)
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'access_issues' AS variable, 'Water access was answered with no issues, yet the list of issues was filled in with none or few.' AS issue, access_issues AS old_value,
       '' AS new_value, 'HH.1' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM h WHERE coalesce(access_issues = 'no' AND (contains(what_access_issues, 'none') OR contains(what_access_issues, 'few')), false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'what_access_issues' AS variable, 'Water access was answered with no issues, yet the list of issues was filled in with none or few.' AS issue, what_access_issues AS old_value,
       '' AS new_value, 'HH.1' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM h WHERE coalesce(access_issues = 'no' AND (contains(what_access_issues, 'none') OR contains(what_access_issues, 'few')), false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'treat_drinking_water' AS variable, 'The household reported not treating drinking water, but did not provide a reason why.' AS issue, treat_drinking_water AS old_value,
       '' AS new_value, 'HH.2' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM h WHERE coalesce(treat_drinking_water = 'never' AND (treatment_reason IS NULL OR treatment_reason = ''), false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'treatment_reason' AS variable, 'The household reported not treating drinking water, but did not provide a reason why.' AS issue, treatment_reason AS old_value,
       '' AS new_value, 'HH.2' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM h WHERE coalesce(treat_drinking_water = 'never' AND (treatment_reason IS NULL OR treatment_reason = ''), false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'access_soap_issues' AS variable, 'Soap is marked as too dear, hard to reach or missing from the market, against the answer that there are no soap issues.' AS issue, access_soap_issues AS old_value,
       '' AS new_value, 'HH.3' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM h WHERE coalesce(access_soap_issues = 'no' AND (what_access_soap_issues IN ('too_expensive', 'difficulty_reach') OR contains(difficulty_access2, 'not_accessible') OR contains(difficulty_access2, 'not_affordable')), false) AND access_soap_issues IS NOT NULL
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'what_access_soap_issues' AS variable, 'Soap is marked as too dear, hard to reach or missing from the market, against the answer that there are no soap issues.' AS issue, what_access_soap_issues AS old_value,
       '' AS new_value, 'HH.3' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM h WHERE coalesce(access_soap_issues = 'no' AND (what_access_soap_issues IN ('too_expensive', 'difficulty_reach') OR contains(difficulty_access2, 'not_accessible') OR contains(difficulty_access2, 'not_affordable')), false) AND what_access_soap_issues IS NOT NULL
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'difficulty_access2' AS variable, 'Soap is marked as too dear, hard to reach or missing from the market, against the answer that there are no soap issues.' AS issue, difficulty_access2 AS old_value,
       '' AS new_value, 'HH.3' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM h WHERE coalesce(access_soap_issues = 'no' AND (what_access_soap_issues IN ('too_expensive', 'difficulty_reach') OR contains(difficulty_access2, 'not_accessible') OR contains(difficulty_access2, 'not_affordable')), false) AND difficulty_access2 IS NOT NULL
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'share_facility' AS variable, 'The facility is shared, but the number of other households is blank.' AS issue, share_facility AS old_value,
       '' AS new_value, 'HH.4' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM h WHERE coalesce(share_facility = 'Yes' AND (hh_share_facility IS NULL OR hh_share_facility = ''), false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'hh_share_facility' AS variable, 'The facility is shared, but the number of other households is blank.' AS issue, hh_share_facility AS old_value,
       '' AS new_value, 'HH.4' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM h WHERE coalesce(share_facility = 'Yes' AND (hh_share_facility IS NULL OR hh_share_facility = ''), false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'w_waterneeds' AS variable, 'Water access is said to be no problem, although few or no homes have enough water.' AS issue, w_waterneeds AS old_value,
       '' AS new_value, 'KI.1' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM k WHERE coalesce(w_wateraccess = 'no' AND w_waterneeds IN ('none', 'few'), false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'w_wateraccess' AS variable, 'Water access is said to be no problem, although few or no homes have enough water.' AS issue, w_wateraccess AS old_value,
       '' AS new_value, 'KI.1' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM k WHERE coalesce(w_wateraccess = 'no' AND w_waterneeds IN ('none', 'few'), false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'h_have_soap' AS variable, 'Few or no homes hold soap, while the answer on soap access names no difficulty.' AS issue, h_have_soap AS old_value,
       '' AS new_value, 'KI.2' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM k WHERE coalesce(h_soapaccess = 'no' AND h_have_soap IN ('none', 'few'), false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'h_soapaccess' AS variable, 'Few or no homes hold soap, while the answer on soap access names no difficulty.' AS issue, h_soapaccess AS old_value,
       '' AS new_value, 'KI.2' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM k WHERE coalesce(h_soapaccess = 'no' AND h_have_soap IN ('none', 'few'), false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'h_soapaccess' AS variable, 'Half or all homes are said to reach soap, while bar soap is marked as out of reach.' AS issue, h_soapaccess AS old_value,
       '' AS new_value, 'KI.3' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM k WHERE coalesce(h_soapaccess IN ('half', 'everyone') AND h_barsoap = 'not_accessible', false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'h_barsoap' AS variable, 'Half or all homes are said to reach soap, while bar soap is marked as out of reach.' AS issue, h_barsoap AS old_value,
       '' AS new_value, 'KI.3' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM k WHERE coalesce(h_soapaccess IN ('half', 'everyone') AND h_barsoap = 'not_accessible', false)
