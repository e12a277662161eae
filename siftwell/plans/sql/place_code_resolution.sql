-- Sub-district then district codes per interview, with the cascade step that found each.
WITH src AS (
    SELECT row_number() OVER (ORDER BY t, CAST(row_index AS BIGINT), uuid) AS id, * EXCLUDE (t, row_index)
    FROM (
        SELECT 0 AS t, uuid, row_index, g_enum_agency, g_enum_agency_other, g_enum_name, g_enum_last_name, g_governorate, g_district, g_sub_district FROM hh_cholera
        UNION ALL
        SELECT 1, uuid, row_index, g_enum_agency, g_enum_agency_other, g_enum_name, g_enum_last_name, g_governorate, g_district, g_sub_district FROM hh_common
    )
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
s3_manual AS (
    SELECT uuid, arg_max(code, struct_pack(f := followup_file, r := followup_row)) AS code FROM (
        SELECT uuid, upper(trim(admin3Pcode_final)) AS code, followup_file, followup_row
        FROM pcode_followup WHERE level = 'admin3'
    )
    WHERE code IS NOT NULL AND code <> '' AND code IN (SELECT admin3Pcode FROM admin_areas)
    GROUP BY uuid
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
d2_manual AS (
    SELECT uuid, arg_max(code, struct_pack(f := followup_file, r := followup_row)) AS code FROM (
        SELECT uuid, upper(trim(admin2Pcode_final)) AS code, followup_file, followup_row
        FROM pcode_followup WHERE level = 'admin2'
    )
    WHERE code IS NOT NULL AND code <> '' AND code IN (SELECT admin2Pcode FROM admin_areas)
    GROUP BY uuid
),
sub AS (
    SELECT src.*, CASE WHEN src.g_sub_district IN (SELECT code FROM s3_areas) THEN src.g_sub_district END AS s_known,
           n.arabic AS s_arabic, n.english AS s_english, s.code AS s_substring, s3m.code AS s_manual
    FROM src LEFT JOIN s3_name n ON src.id = n.id LEFT JOIN s3_sub s ON src.id = s.id LEFT JOIN s3_manual s3m ON src.uuid = s3m.uuid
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
           n.arabic AS d_arabic, n.english AS d_english, s.code AS d_substring, d2m.code AS d_manual
    FROM sub_resolved sub LEFT JOIN d2_name n ON sub.id = n.id LEFT JOIN d2_sub s ON sub.id = s.id LEFT JOIN d2_manual d2m ON sub.uuid = d2m.uuid
),
resolved AS (
    SELECT *, coalesce(d_known, d_child, d_arabic, d_english, d_substring, d_manual) AS district_code,
           CASE WHEN d_known IS NOT NULL THEN 'code' WHEN d_child IS NOT NULL THEN 'child'
                WHEN d_arabic IS NOT NULL THEN 'arabic' WHEN d_english IS NOT NULL THEN 'english'
                WHEN d_substring IS NOT NULL THEN 'substring' WHEN d_manual IS NOT NULL THEN 'manual' END AS district_step
    FROM dis
)
SELECT id, uuid, sub_district_code, sub_district_step, district_code, district_step FROM resolved
