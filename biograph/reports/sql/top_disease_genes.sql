-- Each concept's twenty best-supported genes.
-- uses: concept_genes
SELECT concept_id,
    row_number() OVER (
        PARTITION BY concept_id ORDER BY origin_count DESC, evidence_rows DESC, gene_id
    )::INTEGER AS position,
    gene_id, origin_count, evidence_rows
FROM concept_genes
QUALIFY position <= 20
