-- Each disease's ten most similar diseases, by comparing all that share a gene.
-- uses: associations
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY disease_id) AS genes FROM associations)
SELECT disease_id,
    row_number() OVER (PARTITION BY disease_id ORDER BY jaccard DESC, other_disease_id)::INTEGER
        AS position,
    other_disease_id, shared_genes, jaccard
FROM (
    SELECT a.disease_id, b.disease_id AS other_disease_id, count(*) AS shared_genes,
        count(*) / (a.genes + b.genes - count(*)) AS jaccard
    FROM sized AS a
    JOIN sized AS b ON a.gene_id = b.gene_id AND a.disease_id <> b.disease_id
    GROUP BY a.disease_id, b.disease_id, a.genes, b.genes
)
QUALIFY position <= 10
