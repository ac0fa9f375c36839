-- One node per gene.
-- uses: entrez_genes
SELECT gene_id, gene_symbol, gene_name, chromosome, type_of_gene, ensembl_ids, hgnc_ids
FROM (
    SELECT DISTINCT ON (gene_id) *
    FROM entrez_genes
    ORDER BY gene_id, gene_symbol NULLS LAST, gene_name NULLS LAST, chromosome NULLS LAST,
        type_of_gene NULLS LAST
)
JOIN (
    SELECT gene_id, string_agg(DISTINCT bare_id, '|' ORDER BY bare_id) AS ensembl_ids,
        string_agg(DISTINCT hgnc_id, '|' ORDER BY hgnc_id) AS hgnc_ids
    FROM (SELECT *, split_part(ensembl_id, ':', -1) AS bare_id FROM entrez_genes)
    GROUP BY gene_id
) USING (gene_id)
