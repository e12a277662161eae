-- Distinct district rows of the gazetteer with bilingual names.
SELECT DISTINCT admin2Pcode, admin2Name_ar, admin2Name_en, admin1Name_ar, admin1Name_en FROM admin_areas
