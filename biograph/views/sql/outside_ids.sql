-- Each outside id of each gene record.
SELECT gene_id, unnest(string_split(dbxrefs, '|')) AS outside_id FROM gene_info
