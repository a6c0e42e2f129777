SELECT post_id, false AS is_new FROM seen_ids
UNION
SELECT post_id, true FROM listings ANTI JOIN seen_ids USING (post_id)
