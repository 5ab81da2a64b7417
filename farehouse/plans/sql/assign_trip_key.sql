SELECT trip_sk, conformed.* FROM keyed
