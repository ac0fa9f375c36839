-- The size, distinct rows and null cells of every table of the build.
-- uses: entrez_genes uniprot_proteins string_proteins ctd_target_disease disgenet_target_disease
-- uses: jensenlab_target_disease psygene_target_disease ttd_target_disease biogrid_target_target
-- uses: human_interactome_target_target pathwaycommons_target_target string_target_target
WITH table_rows(table_name, cells) AS (
    SELECT 'entrez_genes', [UNPACK(COLUMNS(*)::VARCHAR)] FROM entrez_genes
    UNION ALL
    SELECT 'uniprot_proteins', [UNPACK(COLUMNS(*)::VARCHAR)] FROM uniprot_proteins
    UNION ALL
    SELECT 'string_proteins', [UNPACK(COLUMNS(*)::VARCHAR)] FROM string_proteins
    UNION ALL
    SELECT 'gene_disease_network', [nullif(cell, 'NA') FOR cell IN [UNPACK(COLUMNS(*)::VARCHAR)]]
    FROM gene_disease_network
    UNION ALL
    SELECT 'gene_attributes', [nullif(cell, 'NA') FOR cell IN [UNPACK(COLUMNS(*)::VARCHAR)]]
    FROM gene_attributes
    UNION ALL
    SELECT 'disease_attributes', [nullif(cell, 'NA') FOR cell IN [UNPACK(COLUMNS(*)::VARCHAR)]]
    FROM disease_attributes
    UNION ALL
    SELECT 'ctd_target_disease', [UNPACK(COLUMNS(*)::VARCHAR)] FROM ctd_target_disease
    UNION ALL
    SELECT 'disgenet_target_disease', [UNPACK(COLUMNS(*)::VARCHAR)] FROM disgenet_target_disease
    UNION ALL
    SELECT 'jensenlab_target_disease', [UNPACK(COLUMNS(*)::VARCHAR)] FROM jensenlab_target_disease
    UNION ALL
    SELECT 'psygene_target_disease', [UNPACK(COLUMNS(*)::VARCHAR)] FROM psygene_target_disease
    UNION ALL
    SELECT 'ttd_target_disease', [UNPACK(COLUMNS(*)::VARCHAR)] FROM ttd_target_disease
    UNION ALL
    SELECT 'biogrid_target_target', [UNPACK(COLUMNS(*)::VARCHAR)] FROM biogrid_target_target
    UNION ALL
    SELECT 'human_interactome_target_target', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM human_interactome_target_target
    UNION ALL
    SELECT 'pathwaycommons_target_target', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM pathwaycommons_target_target
    UNION ALL
    SELECT 'string_target_target', [UNPACK(COLUMNS(*)::VARCHAR)] FROM string_target_target
)
SELECT table_name, stage, count(cells) AS row_count, count(DISTINCT cells) AS distinct_rows,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (VALUES
    ('entrez_genes', '0'),
    ('uniprot_proteins', '0'),
    ('string_proteins', '0'),
    ('gene_disease_network', '0'),
    ('gene_attributes', '0'),
    ('disease_attributes', '0'),
    ('ctd_target_disease', '1_td'),
    ('disgenet_target_disease', '1_td'),
    ('jensenlab_target_disease', '1_td'),
    ('psygene_target_disease', '1_td'),
    ('ttd_target_disease', '1_td'),
    ('biogrid_target_target', '1_tt'),
    ('human_interactome_target_target', '1_tt'),
    ('pathwaycommons_target_target', '1_tt'),
    ('string_target_target', '1_tt')
) AS stages(table_name, stage)
LEFT JOIN table_rows USING (table_name)
GROUP BY ALL
