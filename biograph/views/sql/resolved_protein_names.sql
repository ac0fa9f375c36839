-- Each network protein with the genes of its name.
-- uses: string_proteins alias_lookup
SELECT gene_symbol, string_id, gene_id
FROM string_proteins
LEFT JOIN alias_lookup USING (gene_symbol)
