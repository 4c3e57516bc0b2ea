SELECT lookup, nullif(regexp_replace(code, '[^\x00-\xff]', '?', 'g'), '') AS code,
       nullif(regexp_replace(label, '[^\x00-\xff]', '?', 'g'), '') AS label
FROM (
    SELECT 'country' AS lookup, iso2 AS code, country_common AS label FROM country_codes
    UNION ALL SELECT 'language', iso_code, language_name FROM language_codes
)
