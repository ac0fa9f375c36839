-- The drug-target edges.
-- uses: target_indications target_proteins
SELECT protein_id, gene_name, disease_id, disease_name, phase_evidence
FROM target_indications
LEFT JOIN target_proteins USING (target)
