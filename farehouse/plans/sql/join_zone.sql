SELECT conformed.*, pickup_borough, pickup_zone FROM yellow
