-- Each gene's distinct statuses in order of first appearance.
SELECT gene_id, string_agg(review_status, '|' ORDER BY first_line) AS review_status
FROM (SELECT gene_id, review_status, min(line_no) AS first_line FROM gene2accession GROUP BY ALL)
WHERE review_status IS NOT NULL
GROUP BY gene_id
