SELECT pickup_at, dropoff_at, duration_minutes FROM yellow
