-- The key-value lines of the drug-target disease feed, with their labels taken apart.
-- uses: well_formed_lines
SELECT f[1] AS target, f[2] AS attribute, f[3] AS value, f[4] AS label,
    regexp_replace(
        replace(string_split(f[4], 'ICD-11:')[1], '[', ''), '[\t-\r\x{85}\p{Z}]+$', ''
    ) AS disease_name,
    string_split(regexp_replace(
        replace(string_split(f[4], 'ICD-11:')[-1], ']', ''), '^[\t-\r\x{85}\p{Z}]+', ''
    ), '-') AS codes
FROM well_formed_lines
WHERE feed = 'ttd_disease'
