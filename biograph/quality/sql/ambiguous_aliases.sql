-- The names of several genes.
-- uses: alias_lookup symbol_lookup
SELECT gene_symbol AS name, count(*) AS gene_count,
    array_to_string(list_sort(list(gene_id)), '|') AS gene_ids, count(is_primary) AS primary_count
FROM alias_lookup
LEFT JOIN (SELECT *, true AS is_primary FROM symbol_lookup) USING (gene_id, gene_symbol)
WHERE gene_symbol <> ''
GROUP BY gene_symbol
HAVING gene_count > 1
