-- Every gene record with its registry ids, if any.
SELECT symbol, gene_id, hgnc_id FROM gene_info LEFT JOIN hgnc USING (symbol)
