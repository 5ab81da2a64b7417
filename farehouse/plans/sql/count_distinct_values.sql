SELECT pickup_zones FROM summary
