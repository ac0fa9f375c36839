-- The genes that an approved drug acts on.
-- uses: ttd_target_genes
SELECT DISTINCT gene_id
FROM ttd_target_genes
WHERE phase_evidence = 'Approved' AND gene_id IS NOT NULL
