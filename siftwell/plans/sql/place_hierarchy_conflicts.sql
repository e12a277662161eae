-- Log entries for districts and governorates that disagree with the resolved sub-district code.
WITH h AS (
    SELECT row_number() OVER (ORDER BY t, CAST(row_index AS BIGINT), uuid) AS id, * EXCLUDE (t, row_index)
    FROM (
        SELECT 0 AS t, uuid, row_index, g_governorate, g_district, g_sub_district,
               g_enum_agency, g_enum_name, g_enum_last_name FROM hh_cholera
        UNION ALL
        SELECT 1, uuid, row_index, g_governorate, g_district, g_sub_district,
               g_enum_agency, g_enum_name, g_enum_last_name FROM hh_common
    )
),
typed AS (
    SELECT * FROM h
    WHERE g_sub_district IS NOT NULL AND g_sub_district NOT IN (SELECT admin3Pcode FROM admin_areas)
),
arabic AS (
    SELECT t.id, count(DISTINCT a.admin3Pcode) AS n, min(a.admin3Pcode) AS code
    FROM typed t JOIN admin_areas a
      ON starts_with(a.admin3Pcode, t.g_governorate) AND a.admin3Name_ar = t.g_sub_district
    GROUP BY t.id
),
english AS (
    SELECT t.id, count(DISTINCT a.admin3Pcode) AS n, min(a.admin3Pcode) AS code
    FROM typed t JOIN admin_areas a
      ON starts_with(a.admin3Pcode, t.g_governorate) AND a.admin3Name_en = t.g_sub_district
    GROUP BY t.id
),
by_name AS (
    SELECT t.id, t.uuid, t.g_sub_district,
           CASE WHEN ar.n = 1 THEN ar.code WHEN en.n = 1 THEN en.code END AS code,
           CASE WHEN ar.n = 1 THEN 'arabic' WHEN en.n = 1 THEN 'english' END AS matched_by
    FROM typed t LEFT JOIN arabic ar ON t.id = ar.id LEFT JOIN english en ON t.id = en.id
),
pending AS (
    SELECT t.* FROM typed t JOIN by_name b ON t.id = b.id WHERE b.code IS NULL
),
candidates AS (
    SELECT p.id, a.admin3Pcode AS code, a.admin3Name_ar AS name, length(a.admin3Name_ar) AS len
    FROM pending p JOIN admin_areas a
      ON starts_with(a.admin3Pcode, p.g_governorate) AND a.admin3Name_ar <> ''
     AND contains(p.g_sub_district, a.admin3Name_ar)
),
longest AS (
    SELECT c.id, count(DISTINCT c.code) AS n, min(c.code) AS code, min(c.name) AS name
    FROM candidates c JOIN (SELECT id, max(len) AS len FROM candidates GROUP BY id) m
      ON c.id = m.id AND c.len = m.len
    GROUP BY c.id
),
by_substring AS (
    SELECT p.id, p.uuid, p.g_sub_district,
           CASE WHEN l.n = 1 THEN l.code END AS code, CASE WHEN l.n = 1 THEN l.name END AS matched_name
    FROM pending p LEFT JOIN longest l ON p.id = l.id
),
manual AS (
    SELECT uuid, arg_max(code, struct_pack(f := followup_file, r := followup_row)) AS code FROM (
        SELECT uuid, upper(trim(admin3Pcode_final)) AS code, followup_file, followup_row
        FROM pcode_followup WHERE level = 'admin3'
    )
    WHERE code IS NOT NULL AND code <> '' AND code IN (SELECT admin3Pcode FROM admin_areas)
    GROUP BY uuid
),
resolved AS (
    SELECT h.*,
           CASE WHEN h.g_sub_district IN (SELECT admin3Pcode FROM admin_areas) THEN h.g_sub_district END AS known,
           n.code AS name_code, s.code AS substring_code, m.code AS manual_code
    FROM h LEFT JOIN by_name n ON h.id = n.id LEFT JOIN by_substring s ON h.id = s.id
    LEFT JOIN manual m ON h.uuid = m.uuid
)
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, v.variable,
       CASE v.variable WHEN 'g_district' THEN 'District code lies outside the resolved sub-district code.' ELSE 'Governorate code lies outside the resolved sub-district code.' END AS issue,
       CASE v.variable WHEN 'g_district' THEN g_district ELSE g_governorate END AS old_value,
       CASE v.variable WHEN 'g_district' THEN substr(c, 1, 6) ELSE substr(c, 1, 4) END AS new_value,
       '1' AS check_id, 'Checked with partner' AS fix, 'ON' AS checked_by
FROM (SELECT *, coalesce(known, name_code, substring_code, manual_code) AS c FROM resolved) r
CROSS JOIN (VALUES ('g_district'), ('g_governorate')) AS v(variable)
WHERE c IS NOT NULL AND CASE v.variable
    WHEN 'g_district' THEN g_district IS NULL OR g_district <> substr(c, 1, 6)
    ELSE g_governorate IS NULL OR g_governorate <> substr(c, 1, 4) END
