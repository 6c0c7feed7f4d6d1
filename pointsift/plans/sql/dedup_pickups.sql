SELECT DISTINCT pickup_id, ts, received_at, lat, lon, base FROM pickups
