-- All three channels.
-- uses: channel_evidence
SELECT * EXCLUDE (feed) REPLACE (replace(disease_id, ':', '_') AS disease_id) FROM channel_evidence
