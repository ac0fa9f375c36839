-- The genes on which each publication gives evidence.
-- uses: ctd_target_disease pathwaycommons_target_target biogrid_target_target
-- uses: disgenet_target_disease
WITH edges AS MATERIALIZED (
    SELECT row_number() OVER () AS edge, *
    FROM (
        SELECT 'ctd' AS origin, [gene_id] AS genes, string_split(pubmed_evidence, '|') AS cited
        FROM ctd_target_disease
        UNION ALL
        SELECT 'pathwaycommons', [gene_id_1, gene_id_2], string_split(pubmed_evidence, ';')
        FROM pathwaycommons_target_target
        UNION ALL
        SELECT 'biogrid', [gene_id_1, gene_id_2], [pubmed_evidence] FROM biogrid_target_target
        UNION ALL
        SELECT 'disgenet', [gene_id], [pubmed_evidence::VARCHAR] FROM disgenet_target_disease
    )
), citations AS (
    SELECT edge, origin, genes,
        try_cast(regexp_extract(unnest(cited), '^[+-]?[0-9]+$') AS BIGINT) AS pmid
    FROM edges
)
SELECT pmid, gene_id, count(DISTINCT edge) AS edge_rows, count(DISTINCT origin) AS origin_count
FROM (SELECT edge, origin, pmid, unnest(genes) AS gene_id FROM citations)
WHERE pmid IS NOT NULL AND gene_id IS NOT NULL
GROUP BY ALL
