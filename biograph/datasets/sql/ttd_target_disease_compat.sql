-- The legacy drug-target edges.
-- uses: named_targets target_lines listed_proteins
SELECT protein_id, gene_name, 'ICD11_' || code AS disease_id, disease_name, phase_evidence
FROM named_targets
LEFT JOIN (
    SELECT target, value AS phase_evidence FROM target_lines WHERE attribute = 'INDICATI'
) USING (target)
LEFT JOIN (
    SELECT target, disease_name, unnest(coalesce(codes, [NULL])) AS code
    FROM target_lines
    WHERE attribute = 'INDICATI'
) USING (target)
LEFT JOIN listed_proteins USING (target)
