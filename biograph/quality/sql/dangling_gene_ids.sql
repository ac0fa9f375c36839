-- The gene ids that edges use but the gene table lacks.
-- uses: ctd_target_disease disgenet_target_disease psygene_target_disease biogrid_target_target
-- uses: entrez_genes
SELECT table_name, gene_id, count(*) AS edge_rows,
    CASE WHEN gene_id IN (SELECT gene_id FROM gene_info) THEN 'no_ensembl_id' ELSE 'unknown' END
        AS reason
FROM (
    SELECT 'ctd_target_disease' AS table_name, gene_id FROM ctd_target_disease
    UNION ALL SELECT 'disgenet_target_disease', gene_id FROM disgenet_target_disease
    UNION ALL SELECT 'psygene_target_disease', gene_id FROM psygene_target_disease
    UNION ALL SELECT 'biogrid_target_target', gene_id_1 FROM biogrid_target_target
    UNION ALL
    SELECT 'biogrid_target_target', nullif(gene_id_2, gene_id_1) FROM biogrid_target_target
)
ANTI JOIN entrez_genes USING (gene_id)
WHERE gene_id IS NOT NULL
GROUP BY table_name, gene_id
