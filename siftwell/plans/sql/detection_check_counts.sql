-- Entries, flagged interviews and affected variables per check of the household detection run.
WITH entries AS (
WITH raw_headers AS (
    SELECT 'cholera' AS tool, column_name AS name FROM (DESCRIBE hh_cholera)
    UNION ALL
    SELECT 'common', column_name FROM (DESCRIBE hh_common)
),
headers AS (
    SELECT tool, CASE h
        WHEN 'row_index' THEN 'index'
        WHEN 'export_no' THEN 'number'
        WHEN 'adapt_lack.further' THEN 'adapt_lack.further_source'
        WHEN 'adapt_lack.dangerous' THEN 'adapt_lack.dangerous_source'
        WHEN 'adapt_lack.surface_water_other' THEN 'adapt_lack.less_preferred_drinking'
        WHEN 'adapt_lack.surface_water' THEN 'adapt_lack.surface_drinking'
        WHEN 'adapt_lack.untreated' THEN 'adapt_lack.less_preferred_other'
        WHEN 'adapt_lack.other_surface' THEN 'adapt_lack.surface_other'
        ELSE h END AS name
    FROM (SELECT tool, replace(regexp_replace(name, '^(Chol_HH_|Comm_HH_)', ''), '__', '.') AS h FROM raw_headers)
),
widths AS (
    SELECT count(DISTINCT name) + 3 AS total,
           count(DISTINCT name) FILTER (WHERE tool = 'cholera') AS cholera,
           count(DISTINCT name) FILTER (WHERE tool = 'common') AS common
    FROM headers
),
h AS (
    SELECT row_number() OVER (ORDER BY t, CAST(row_index AS BIGINT), uuid) AS id, * EXCLUDE (t, row_index)
    FROM (
        SELECT 0 AS t, 'cholera' AS tool, len(l) - list_count(l) + (SELECT total - cholera - 3 FROM widths) AS c, uuid, row_index, "end", date_survey, g_enum_agency, g_enum_agency_other, g_enum_name, g_enum_last_name, g_governorate, g_district, g_sub_district,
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
        FROM (SELECT *, list_value(*COLUMNS(*)) AS l FROM hh_cholera)
        UNION ALL
        SELECT 1 AS t, 'common' AS tool, len(l) - list_count(l) + (SELECT total - common - 3 FROM widths) AS c, uuid, row_index, "end", date_survey, g_enum_agency, g_enum_agency_other, g_enum_name, g_enum_last_name, g_governorate, g_district, g_sub_district,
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
        FROM (SELECT *, list_value(*COLUMNS(*)) AS l FROM hh_common)
    )
),
src AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY "end" DESC NULLS LAST, id) AS rn FROM h
    ) WHERE rn = 1
),
s3_areas AS (
    SELECT DISTINCT admin3Pcode AS code, admin3Name_ar AS name_ar, admin3Name_en AS name_en FROM admin_areas
),
s3_typed AS (
    SELECT id, g_governorate, g_sub_district AS value FROM src
    WHERE g_sub_district IS NOT NULL AND g_sub_district NOT IN (SELECT code FROM s3_areas)
),
s3_ar AS (
    SELECT t.id, count(DISTINCT a.code) AS n, min(a.code) AS code
    FROM s3_typed t JOIN s3_areas a ON starts_with(a.code, t.g_governorate) AND a.name_ar = t.value
    GROUP BY t.id
),
s3_en AS (
    SELECT t.id, count(DISTINCT a.code) AS n, min(a.code) AS code
    FROM s3_typed t JOIN s3_areas a ON starts_with(a.code, t.g_governorate) AND a.name_en = t.value
    GROUP BY t.id
),
s3_name AS (
    SELECT t.id, CASE WHEN ar.n = 1 THEN ar.code END AS arabic,
           CASE WHEN coalesce(ar.n, 0) <> 1 AND en.n = 1 THEN en.code END AS english
    FROM s3_typed t LEFT JOIN s3_ar ar ON t.id = ar.id LEFT JOIN s3_en en ON t.id = en.id
),
s3_cand AS (
    SELECT t.id, a.code, length(a.name_ar) AS len
    FROM s3_typed t JOIN s3_name n ON t.id = n.id AND n.arabic IS NULL AND n.english IS NULL
    JOIN s3_areas a ON starts_with(a.code, t.g_governorate) AND a.name_ar IS NOT NULL AND a.name_ar <> ''
     AND contains(t.value, a.name_ar)
),
s3_sub AS (
    SELECT c.id, CASE WHEN count(DISTINCT c.code) = 1 THEN min(c.code) END AS code
    FROM s3_cand c JOIN (SELECT id, max(len) AS len FROM s3_cand GROUP BY id) m ON c.id = m.id AND c.len = m.len
    GROUP BY c.id
),
d2_areas AS (
    SELECT DISTINCT admin2Pcode AS code, admin2Name_ar AS name_ar, admin2Name_en AS name_en FROM admin_areas
),
d2_typed AS (
    SELECT id, g_governorate, g_district AS value FROM src
    WHERE g_district IS NOT NULL AND g_district NOT IN (SELECT code FROM d2_areas)
),
d2_ar AS (
    SELECT t.id, count(DISTINCT a.code) AS n, min(a.code) AS code
    FROM d2_typed t JOIN d2_areas a ON starts_with(a.code, t.g_governorate) AND a.name_ar = t.value
    GROUP BY t.id
),
d2_en AS (
    SELECT t.id, count(DISTINCT a.code) AS n, min(a.code) AS code
    FROM d2_typed t JOIN d2_areas a ON starts_with(a.code, t.g_governorate) AND a.name_en = t.value
    GROUP BY t.id
),
d2_name AS (
    SELECT t.id, CASE WHEN ar.n = 1 THEN ar.code END AS arabic,
           CASE WHEN coalesce(ar.n, 0) <> 1 AND en.n = 1 THEN en.code END AS english
    FROM d2_typed t LEFT JOIN d2_ar ar ON t.id = ar.id LEFT JOIN d2_en en ON t.id = en.id
),
d2_cand AS (
    SELECT t.id, a.code, length(a.name_ar) AS len
    FROM d2_typed t JOIN d2_name n ON t.id = n.id AND n.arabic IS NULL AND n.english IS NULL
    JOIN d2_areas a ON starts_with(a.code, t.g_governorate) AND a.name_ar IS NOT NULL AND a.name_ar <> ''
     AND contains(t.value, a.name_ar)
),
d2_sub AS (
    SELECT c.id, CASE WHEN count(DISTINCT c.code) = 1 THEN min(c.code) END AS code
    FROM d2_cand c JOIN (SELECT id, max(len) AS len FROM d2_cand GROUP BY id) m ON c.id = m.id AND c.len = m.len
    GROUP BY c.id
),
sub AS (
    SELECT src.*, CASE WHEN src.g_sub_district IN (SELECT code FROM s3_areas) THEN src.g_sub_district END AS s_known,
           n.arabic AS s_arabic, n.english AS s_english, s.code AS s_substring, CAST(NULL AS VARCHAR) AS s_manual
    FROM src LEFT JOIN s3_name n ON src.id = n.id LEFT JOIN s3_sub s ON src.id = s.id 
),
sub_resolved AS (
    SELECT *, coalesce(s_known, s_arabic, s_english, s_substring, s_manual) AS sub_district_code,
           CASE WHEN s_known IS NOT NULL THEN 'code' WHEN s_arabic IS NOT NULL THEN 'arabic'
                WHEN s_english IS NOT NULL THEN 'english' WHEN s_substring IS NOT NULL THEN 'substring'
                WHEN s_manual IS NOT NULL THEN 'manual' END AS sub_district_step
    FROM sub
),
dis AS (
    SELECT sub.*, CASE WHEN sub.g_district IN (SELECT code FROM d2_areas) THEN sub.g_district END AS d_known,
           CASE WHEN contains(coalesce(sub_district_code, g_sub_district), g_governorate)
                 AND substr(coalesce(sub_district_code, g_sub_district), 1, 6) IN (SELECT code FROM d2_areas)
                THEN substr(coalesce(sub_district_code, g_sub_district), 1, 6) END AS d_child,
           n.arabic AS d_arabic, n.english AS d_english, s.code AS d_substring, CAST(NULL AS VARCHAR) AS d_manual
    FROM sub_resolved sub LEFT JOIN d2_name n ON sub.id = n.id LEFT JOIN d2_sub s ON sub.id = s.id 
),
resolved AS (
    SELECT *, coalesce(d_known, d_child, d_arabic, d_english, d_substring, d_manual) AS district_code,
           CASE WHEN d_known IS NOT NULL THEN 'code' WHEN d_child IS NOT NULL THEN 'child'
                WHEN d_arabic IS NOT NULL THEN 'arabic' WHEN d_english IS NOT NULL THEN 'english'
                WHEN d_substring IS NOT NULL THEN 'substring' WHEN d_manual IS NOT NULL THEN 'manual' END AS district_step
    FROM dis
),
clean AS (
    SELECT * FROM src
    WHERE NOT coalesce(g_enum_name = 'TEST', false)
      AND NOT coalesce(contains(g_enum_last_name, 'TEST'), false)
      AND NOT coalesce(contains(g_enum_last_name, 'Test'), false)
),
limits AS (
    SELECT tool, q[2] + 2.5 * (q[2] - q[1]) AS threshold
    FROM (SELECT tool, quantile_cont(c, [0.25, 0.75]) AS q FROM clean GROUP BY tool)
),
cells AS (
    SELECT *, ln(x) AS y FROM (
        SELECT *,
               CASE WHEN regexp_full_match(trim(old_value, E' \t\n\r\f'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN CAST(trim(old_value, E' \t\n\r\f') AS DOUBLE) END AS x
        FROM (
        SELECT uuid, g_enum_agency, g_enum_name, g_enum_last_name, g_sub_district, 'hh_number' AS variable, hh_number AS old_value FROM clean
        UNION ALL SELECT uuid, g_enum_agency, g_enum_name, g_enum_last_name, g_sub_district, 'hh_member_infant' AS variable, hh_member_infant AS old_value FROM clean
        UNION ALL SELECT uuid, g_enum_agency, g_enum_name, g_enum_last_name, g_sub_district, 'hh_member_child' AS variable, hh_member_child AS old_value FROM clean
        UNION ALL SELECT uuid, g_enum_agency, g_enum_name, g_enum_last_name, g_sub_district, 'hh_member_adult' AS variable, hh_member_adult AS old_value FROM clean
        UNION ALL SELECT uuid, g_enum_agency, g_enum_name, g_enum_last_name, g_sub_district, 'hh_member_elderly' AS variable, hh_member_elderly AS old_value FROM clean
        UNION ALL SELECT uuid, g_enum_agency, g_enum_name, g_enum_last_name, g_sub_district, 'hh_share_facility' AS variable, hh_share_facility AS old_value FROM clean
        UNION ALL SELECT uuid, g_enum_agency, g_enum_name, g_enum_last_name, g_sub_district, 'days_since_case' AS variable, days_since_case AS old_value FROM clean
        )
    ) WHERE x > 0
),
fences AS (
    SELECT variable, q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (
        SELECT variable, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM cells
        GROUP BY variable HAVING count(y) >= 2
    )
)
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname, g_sub_district AS area, 'g_sub_district' AS variable, 'This is no place code of the gazetteer.' AS issue, g_sub_district AS old_value,
       coalesce(sub_district_code, '') AS new_value, '1' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM resolved WHERE sub_district_code IS NULL OR sub_district_step <> 'code'
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname, g_sub_district AS area, 'g_district', 'This is no place code of the gazetteer.', g_district, coalesce(district_code, ''), '1', 'Checked with partner', 'ON'
FROM resolved WHERE district_code IS NULL OR district_step <> 'code'
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname, g_sub_district AS area, v.variable, 'The agency is missing, unlisted or given as other.' AS issue,
       CASE v.variable WHEN 'g_enum_agency' THEN g_enum_agency ELSE g_enum_agency_other END AS old_value,
       '' AS new_value, '2' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM src CROSS JOIN (VALUES ('g_enum_agency'), ('g_enum_agency_other')) AS v(variable)
WHERE g_enum_agency IS NULL OR g_enum_agency = 'other' OR g_enum_agency NOT IN (
    SELECT name FROM form_choices WHERE list_name = 'enum_agency' AND form IN ('hh_cholera', 'hh_common'))
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname, g_sub_district AS area, 'Number of NA entries' AS variable, 'The majority of entries are NAs' AS issue,
       CAST(c AS VARCHAR) AS old_value, '' AS new_value, '2' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM clean JOIN limits USING (tool) WHERE c > threshold
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname, g_sub_district AS area, variable, 'value seems too high/too low.' AS issue, old_value, '' AS new_value,
       '3' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM cells JOIN fences USING (variable) WHERE y < lo OR y > hi
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'access_issues' AS variable, 'Water access was answered with no issues, yet the list of issues was filled in with none or few.' AS issue, access_issues AS old_value,
       '' AS new_value, 'HH.1' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM clean WHERE coalesce(access_issues = 'no' AND (contains(what_access_issues, 'none') OR contains(what_access_issues, 'few')), false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'what_access_issues' AS variable, 'Water access was answered with no issues, yet the list of issues was filled in with none or few.' AS issue, what_access_issues AS old_value,
       '' AS new_value, 'HH.1' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM clean WHERE coalesce(access_issues = 'no' AND (contains(what_access_issues, 'none') OR contains(what_access_issues, 'few')), false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'treat_drinking_water' AS variable, 'The household reported not treating drinking water, but did not provide a reason why.' AS issue, treat_drinking_water AS old_value,
       '' AS new_value, 'HH.2' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM clean WHERE coalesce(treat_drinking_water = 'never' AND (treatment_reason IS NULL OR treatment_reason = ''), false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'treatment_reason' AS variable, 'The household reported not treating drinking water, but did not provide a reason why.' AS issue, treatment_reason AS old_value,
       '' AS new_value, 'HH.2' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM clean WHERE coalesce(treat_drinking_water = 'never' AND (treatment_reason IS NULL OR treatment_reason = ''), false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'access_soap_issues' AS variable, 'Soap is marked as too dear, hard to reach or missing from the market, against the answer that there are no soap issues.' AS issue, access_soap_issues AS old_value,
       '' AS new_value, 'HH.3' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM clean WHERE coalesce(access_soap_issues = 'no' AND (what_access_soap_issues IN ('too_expensive', 'difficulty_reach') OR contains(difficulty_access2, 'not_accessible') OR contains(difficulty_access2, 'not_affordable')), false) AND access_soap_issues IS NOT NULL
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'what_access_soap_issues' AS variable, 'Soap is marked as too dear, hard to reach or missing from the market, against the answer that there are no soap issues.' AS issue, what_access_soap_issues AS old_value,
       '' AS new_value, 'HH.3' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM clean WHERE coalesce(access_soap_issues = 'no' AND (what_access_soap_issues IN ('too_expensive', 'difficulty_reach') OR contains(difficulty_access2, 'not_accessible') OR contains(difficulty_access2, 'not_affordable')), false) AND what_access_soap_issues IS NOT NULL
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'difficulty_access2' AS variable, 'Soap is marked as too dear, hard to reach or missing from the market, against the answer that there are no soap issues.' AS issue, difficulty_access2 AS old_value,
       '' AS new_value, 'HH.3' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM clean WHERE coalesce(access_soap_issues = 'no' AND (what_access_soap_issues IN ('too_expensive', 'difficulty_reach') OR contains(difficulty_access2, 'not_accessible') OR contains(difficulty_access2, 'not_affordable')), false) AND difficulty_access2 IS NOT NULL
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'share_facility' AS variable, 'The facility is shared, but the number of other households is blank.' AS issue, share_facility AS old_value,
       '' AS new_value, 'HH.4' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM clean WHERE coalesce(share_facility = 'Yes' AND (hh_share_facility IS NULL OR hh_share_facility = ''), false)
UNION ALL
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'hh_share_facility' AS variable, 'The facility is shared, but the number of other households is blank.' AS issue, hh_share_facility AS old_value,
       '' AS new_value, 'HH.4' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM clean WHERE coalesce(share_facility = 'Yes' AND (hh_share_facility IS NULL OR hh_share_facility = ''), false)
)
SELECT check_id, count(*) AS n_entries, count(DISTINCT uuid) AS n_interviews,
       coalesce(list_sort(list(DISTINCT variable) FILTER (WHERE variable IS NOT NULL)), []) AS variables
FROM entries GROUP BY check_id
