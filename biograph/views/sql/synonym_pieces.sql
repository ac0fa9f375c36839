-- The numbered pieces of each synonym list.
SELECT gene_id, (generate_subscripts(pieces, 1) - 1)::INTEGER AS place, unnest(pieces) AS synonym
FROM (SELECT gene_id, string_split(synonyms, '|') AS pieces FROM gene_info)
