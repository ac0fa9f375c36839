-- The names that resolve to no gene.
-- uses: jensenlab_target_disease pathway_lines string_proteins symbol_lookup
WITH unresolved AS (
    SELECT 'jensenlab' AS origin, gene_symbol FROM jensenlab_target_disease WHERE gene_id IS NULL
    UNION ALL
    SELECT *
    FROM (
        SELECT 'pathwaycommons', unnest([participant_a, participant_b]) AS gene_symbol
        FROM pathway_lines
        UNION ALL
        SELECT 'string', gene_symbol FROM string_proteins
    )
    ANTI JOIN symbol_lookup USING (gene_symbol)
), folding AS (
    SELECT gene_symbol,
        translate(
            trim(gene_symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS folded
    FROM (SELECT gene_symbol FROM unresolved UNION SELECT gene_symbol FROM alias_lookup)
)
SELECT origin, gene_symbol AS name, mentions, count(DISTINCT gene_id) AS near_genes,
    CASE WHEN near_genes = 1 THEN min(gene_id) END AS suggested_gene_id
FROM (SELECT *, count(*) AS mentions FROM unresolved GROUP BY ALL)
JOIN folding USING (gene_symbol)
LEFT JOIN (SELECT gene_id, folded FROM alias_lookup JOIN folding USING (gene_symbol)) USING (folded)
GROUP BY origin, gene_symbol, mentions
