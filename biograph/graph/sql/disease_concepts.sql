-- The shared concept of each disease node.
-- uses: disease_nodes
SELECT origin, disease_id, name_key,
    CASE WHEN name_key IS NULL THEN disease_id ELSE min(disease_id) OVER concept END AS concept_id,
    CASE WHEN name_key IS NULL THEN 1 ELSE count(DISTINCT origin) OVER concept END AS origin_count
FROM (
    SELECT *,
        nullif(trim(regexp_replace(lower(disease_name), '[^\p{L}\p{Nd}]+', ' ', 'g')), '')
            AS name_key
    FROM disease_nodes
)
WINDOW concept AS (PARTITION BY name_key)
