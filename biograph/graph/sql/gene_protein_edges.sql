-- The proteins that each gene encodes.
-- uses: symbol_lookup
SELECT DISTINCT gene_id, entry AS uniprot_id, entry_name AS uniprot_entry_name, reviewed,
    nullif(pathway, '') AS pathway
FROM (SELECT *, trim(unnest(string_split(gene_names_primary, ';')), ' ') AS piece FROM uniprot)
JOIN symbol_lookup ON gene_symbol = piece
WHERE piece <> ''
