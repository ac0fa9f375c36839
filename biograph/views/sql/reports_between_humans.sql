-- The curated reports between human genes.
SELECT * FROM biogrid WHERE organism_a = 9606 AND organism_b = 9606
