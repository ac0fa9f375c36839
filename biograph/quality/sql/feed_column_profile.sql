-- The nulls, placeholders and lengths of each text column.
WITH cells AS (
    SELECT 'gene_info' AS table_name, column_name, cell
    FROM gene_info UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        symbol, synonyms, dbxrefs, chromosome, map_location, description, type_of_gene, full_name,
        other_designations
    ))
    UNION ALL
    SELECT 'hgnc', column_name, cell
    FROM hgnc UNPIVOT INCLUDE NULLS (cell FOR column_name IN (hgnc_id, symbol, approved_name))
    UNION ALL
    SELECT 'gene2accession', column_name, cell
    FROM gene2accession
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (review_status, protein_accession_version))
    UNION ALL
    SELECT 'uniprot', column_name, cell
    FROM uniprot UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        entry, entry_name, protein_names, reviewed, gene_names_primary, pathway
    ))
    UNION ALL
    SELECT 'string_info', column_name, cell
    FROM string_info
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (string_protein_id, preferred_name))
    UNION ALL
    SELECT 'string_links', column_name, cell
    FROM string_links UNPIVOT INCLUDE NULLS (cell FOR column_name IN (protein1, protein2))
    UNION ALL
    SELECT 'biogrid', column_name, cell
    FROM biogrid UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        entrez_gene_a, entrez_gene_b, qualifications, pubmed_id, score, source_database
    ))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count, count(*) FILTER (cell = '-') AS dash_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell)) AS max_length
FROM cells
GROUP BY ALL
