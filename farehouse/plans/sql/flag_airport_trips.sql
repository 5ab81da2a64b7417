SELECT conformed.*, at_airport::INT AS is_airport_trip FROM yellow
