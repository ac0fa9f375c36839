-- The evidence on approved targets for diseases that are not their indications.
-- uses: concept_genes approved_targets
SELECT gene_id, concept_id, origin_count, evidence_rows
FROM concept_genes
JOIN approved_targets USING (gene_id)
WHERE NOT is_indication
