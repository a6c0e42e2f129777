SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS fetched_day
FROM listings
