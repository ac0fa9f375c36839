-- One row per gene record and Ensembl id.
SELECT gene_id,
    nullif(description, '-') AS gene_name,
    nullif(symbol, '-') AS gene_symbol,
    nullif(chromosome, '-') AS chromosome,
    nullif(map_location, '-') AS map_location,
    nullif(type_of_gene, '-') AS type_of_gene,
    nullif(replace(synonyms, '|', ';'), '-') AS alternative_symbols,
    full_name || '|' || other_designations AS synonym,
    ensembl_id
FROM (SELECT *, unnest(string_split(dbxrefs, '|')) AS ensembl_id FROM gene_info)
WHERE lower(ensembl_id) LIKE 'ensembl%'
