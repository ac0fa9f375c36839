-- What each source loses and gains when its ends are mapped.
-- uses: human_interactome_target_target pathwaycommons_target_target string_target_target
WITH inputs AS (
    SELECT 'human_interactome' AS origin,
        ensembl_id_1 IN (SELECT ensembl_id FROM ensembl_lookup) AS first_end,
        ensembl_id_2 IN (SELECT ensembl_id FROM ensembl_lookup) AS second_end
    FROM interactome_pairs
    UNION ALL
    SELECT 'pathwaycommons',
        coalesce(participant_a IN (SELECT gene_symbol FROM symbol_lookup), false),
        coalesce(participant_b IN (SELECT gene_symbol FROM symbol_lookup), false)
    FROM pathway_lines
    UNION ALL
    SELECT 'string', protein1 IN (SELECT string_id FROM protein_lookup),
        protein2 IN (SELECT string_id FROM protein_lookup)
    FROM protein_links
), outputs AS (
    SELECT 'human_interactome' AS origin, count(*) AS output_rows
    FROM human_interactome_target_target
    UNION ALL SELECT 'pathwaycommons', count(*) FROM pathwaycommons_target_target
    UNION ALL SELECT 'string', count(*) FROM string_target_target
)
SELECT origin, count(first_end) AS input_rows,
    count(*) FILTER (first_end AND second_end) AS both_mapped,
    count(*) FILTER (first_end <> second_end) AS one_mapped,
    count(*) FILTER (NOT first_end AND NOT second_end) AS none_mapped,
    output_rows
FROM outputs
LEFT JOIN inputs USING (origin)
GROUP BY origin, output_rows
