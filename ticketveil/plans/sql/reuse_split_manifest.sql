-- Every sample id of the annotated tickets or the manifest, and on which side it is found.
SELECT coalesce(t.sample_id, m.sample_id) AS sample_id,
    m.split_name,
    CASE WHEN t.sample_id IS NULL THEN 'no_sample' WHEN m.sample_id IS NULL THEN 'unassigned' ELSE 'assigned' END
        AS status,
    CASE WHEN t.sample_id IS NOT NULL THEN coalesce(len(t.entities), 0)::INTEGER END AS entity_count
FROM annotated_tickets AS t FULL JOIN split_manifest AS m ON t.sample_id = m.sample_id
