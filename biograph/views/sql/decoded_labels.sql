-- Each indication's label with its name and codes.
-- uses: target_lines
SELECT label, disease_name,
    'ICD11_' || unnest(CASE WHEN contains(label, 'ICD-11:') THEN codes ELSE [NULL] END)
        AS disease_id
FROM target_lines
WHERE attribute = 'INDICATI'
