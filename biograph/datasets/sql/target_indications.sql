-- One row per target, name, indication and disease code.
-- uses: named_targets target_lines
SELECT named_targets.*, phase_evidence, disease_name, 'ICD11_' || code AS disease_id
FROM named_targets
LEFT JOIN (
    SELECT target, value AS phase_evidence, disease_name,
        unnest(CASE WHEN contains(label, 'ICD-11:') THEN codes ELSE [NULL] END) AS code
    FROM target_lines
    WHERE attribute = 'INDICATI'
) USING (target)
