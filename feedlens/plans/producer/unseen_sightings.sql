SELECT * FROM listings ANTI JOIN seen_ids USING (post_id)
