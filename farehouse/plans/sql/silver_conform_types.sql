SELECT conformed.* FROM cabs WHERE feed = 'late'
