-- The best report on each ordered pair.
-- uses: human_reports
SELECT * EXCLUDE (score_text, curated_at)
FROM human_reports
QUALIFY row_number() OVER (
    PARTITION BY gene_id_1, gene_id_2
    ORDER BY score DESC NULLS LAST, pubmed_evidence NULLS LAST, source NULLS LAST,
        phenotypes NULLS LAST
) = 1
