SELECT * FROM (SELECT DISTINCT * FROM listings)
QUALIFY coalesce(
    epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY post_id ORDER BY fetched_at)
        > 86400000000,
    true)
