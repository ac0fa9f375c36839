-- The registry's id for each symbol.
SELECT hgnc_id, symbol AS gene_symbol FROM hgnc
