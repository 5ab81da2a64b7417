SELECT conformed.* FROM yellow
