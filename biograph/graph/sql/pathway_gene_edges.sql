-- The genes that take part in each named pathway.
-- uses: well_formed_lines symbol_lookup
WITH mentions AS (
    SELECT file_name, line_no, f[6] AS names, unnest([f[1], f[3]]) AS gene_symbol
    FROM well_formed_lines
    WHERE feed = 'pathwaycommons'
)
SELECT pathway, gene_id, count(*) AS interactions
FROM (
    SELECT DISTINCT file_name, line_no, gene_id, unnest(string_split(names, ';')) AS pathway
    FROM mentions
    JOIN symbol_lookup USING (gene_symbol)
)
WHERE pathway <> ''
GROUP BY ALL
