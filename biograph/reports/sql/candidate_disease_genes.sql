-- Each disease's twenty best candidates, by trying every neighbour of its genes.
-- uses: associations curated_neighbours
SELECT disease_id,
    row_number() OVER (PARTITION BY disease_id ORDER BY linked_genes DESC, degree, gene_id)::INTEGER
        AS position,
    gene_id, linked_genes, degree
FROM (
    SELECT disease_id, neighbour AS gene_id, count(*) AS linked_genes
    FROM associations
    JOIN curated_neighbours ON gene = associations.gene_id
    GROUP BY disease_id, neighbour
)
ANTI JOIN associations USING (disease_id, gene_id)
JOIN (
    SELECT gene AS gene_id, count(*) AS degree FROM curated_neighbours GROUP BY ALL
) USING (gene_id)
QUALIFY position <= 20
