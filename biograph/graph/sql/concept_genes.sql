-- The evidence on each gene and disease concept, over all sources.
-- uses: gene_disease_edges disease_concepts
SELECT concept_id, gene_id, count(DISTINCT origin) AS origin_count,
    sum(evidence_rows)::BIGINT AS evidence_rows, bool_or(origin = 'ttd') AS is_indication
FROM gene_disease_edges
JOIN disease_concepts USING (origin, disease_id)
GROUP BY concept_id, gene_id
