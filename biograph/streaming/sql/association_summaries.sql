-- One summary per gene and disease.
-- uses: linked_evidence
SELECT gene_id, disease_id, count(*) AS evidence_rows,
    max(score) FILTER (NOT isnan(score)) AS best_score,
    min(pub_year) AS first_year, max(pub_year) AS last_year
FROM linked_evidence
GROUP BY ALL
