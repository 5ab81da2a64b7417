SELECT conformed.*, payment_method FROM yellow
