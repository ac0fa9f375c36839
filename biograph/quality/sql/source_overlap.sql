-- The agreement between each two interaction sources.
-- uses: gene_network
WITH sources AS (
    SELECT unnest(['biogrid', 'human_interactome', 'pathwaycommons', 'string']) AS origin
)
SELECT a.origin AS origin_a, b.origin AS origin_b,
    count(*) FILTER (contains(origins, a.origin)) AS edges_a,
    count(*) FILTER (contains(origins, b.origin)) AS edges_b,
    count(*) FILTER (contains(origins, a.origin) AND contains(origins, b.origin)) AS shared_edges,
    shared_edges / nullif(edges_a + edges_b - shared_edges, 0) AS jaccard
FROM sources AS a
JOIN sources AS b ON a.origin < b.origin
LEFT JOIN gene_network ON true
GROUP BY a.origin, b.origin
