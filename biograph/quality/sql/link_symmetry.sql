-- The pairs whose two directions disagree.
-- uses: protein_links
SELECT least(protein1, protein2) AS protein_a, greatest(protein1, protein2) AS protein_b,
    count(*) FILTER (protein1 < protein2) AS forward_rows,
    count(*) FILTER (protein1 > protein2) AS backward_rows,
    max(combined_score) FILTER (protein1 < protein2) AS forward_score,
    max(combined_score) FILTER (protein1 > protein2) AS backward_score,
    CASE
        WHEN forward_rows = 0 OR backward_rows = 0 THEN 'one_way'
        WHEN forward_score IS DISTINCT FROM backward_score THEN 'unequal'
    END AS problem
FROM protein_links
WHERE protein1 <> protein2
GROUP BY protein_a, protein_b
HAVING problem IS NOT NULL
