-- Each disease's evidence and genes by year.
-- uses: linked_evidence
SELECT disease_id, pub_year, count(*) AS evidence_rows, count(DISTINCT publication) AS publications,
    count(DISTINCT gene_id) FILTER (pub_year = first_year) AS new_genes,
    sum(new_genes) OVER (PARTITION BY disease_id ORDER BY pub_year)::BIGINT AS genes_so_far
FROM (
    SELECT *, min(pub_year) OVER (PARTITION BY disease_id, gene_id) AS first_year
    FROM linked_evidence
    WHERE pub_year IS NOT NULL
)
GROUP BY disease_id, pub_year
