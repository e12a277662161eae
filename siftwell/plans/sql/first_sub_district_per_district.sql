-- Per district code, the gazetteer row with the smallest sub-district code.
SELECT admin2Pcode, admin3Pcode, admin2Name_ar, admin2Name_en, admin1Name_ar, admin1Name_en FROM (
    SELECT *, row_number() OVER (PARTITION BY admin2Pcode ORDER BY admin3Pcode) AS r FROM admin_areas
) WHERE r = 1
