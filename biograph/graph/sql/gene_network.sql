-- The undirected gene network over all four interaction sources.
-- uses: biogrid_target_target human_interactome_target_target pathwaycommons_target_target
-- uses: string_target_target
SELECT least(gene_id_1, gene_id_2) AS gene_a, greatest(gene_id_1, gene_id_2) AS gene_b,
    array_to_string(list_sort(list_distinct(list(origin))), '|') AS origins,
    count(DISTINCT origin) AS origin_count, count(*) AS evidence_rows, max(score) AS best_score
FROM (
    SELECT 'biogrid' AS origin, gene_id_1, gene_id_2, NULL AS score FROM biogrid_target_target
    UNION ALL
    SELECT 'human_interactome', gene_id_1, gene_id_2, NULL FROM human_interactome_target_target
    UNION ALL
    SELECT 'pathwaycommons', gene_id_1, gene_id_2, NULL FROM pathwaycommons_target_target
    UNION ALL
    SELECT 'string', gene_id_1, gene_id_2, combined_score FROM string_target_target
)
WHERE gene_a < gene_b
GROUP BY gene_a, gene_b
