-- Each protein's triangles, by closing every path of two edges that climbs in degree.
-- uses: protein_neighbours
WITH degrees AS (
    SELECT protein, count(*) AS degree, row_number() OVER (ORDER BY count(*), protein) AS place
    FROM protein_neighbours
    GROUP BY protein
), upward AS MATERIALIZED (
    SELECT a.place AS low, b.place AS high
    FROM protein_neighbours
    JOIN degrees AS a USING (protein)
    JOIN degrees AS b ON b.protein = neighbour
    WHERE a.place < b.place
), corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS corner
    FROM upward AS a
    JOIN upward AS b ON b.low = a.high
    SEMI JOIN upward AS c ON c.low = a.low AND c.high = b.high
)
SELECT protein, degree, count(corner) AS triangles,
    CASE WHEN degree = 1 THEN 0 ELSE triangles / (degree * (degree - 1) / 2) END AS clustering
FROM degrees
LEFT JOIN corners ON corner = place
GROUP BY protein, degree
