-- The proteins named by a registered symbol.
SELECT string_protein_id, symbol, hgnc_id FROM string_info JOIN hgnc ON symbol = preferred_name
