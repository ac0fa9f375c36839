-- The gene-disease edges of all five sources.
-- uses: ctd_target_disease disgenet_target_disease jensenlab_target_disease
-- uses: psygene_target_disease ttd_target_genes
SELECT origin, gene_id, disease_id, count(*) AS evidence_rows,
    max(score) FILTER (NOT isnan(score)) AS best_score
FROM (
    SELECT 'ctd' AS origin, gene_id, disease_id, NULL::DOUBLE AS score FROM ctd_target_disease
    UNION ALL
    SELECT 'disgenet', gene_id, disease_id, score FROM disgenet_target_disease
    UNION ALL
    SELECT 'jensenlab', gene_id, disease_id, confidence FROM jensenlab_target_disease
    UNION ALL
    SELECT 'psygene', gene_id, disease_id, score FROM psygene_target_disease
    UNION ALL
    SELECT 'ttd', gene_id, disease_id, NULL FROM ttd_target_genes
)
WHERE gene_id IS NOT NULL AND disease_id <> ''
GROUP BY ALL
