-- The registry under the gene table's column names.
SELECT hgnc_id, symbol AS gene_symbol, approved_name AS gene_name FROM hgnc
