SELECT source.*, rejection_reason FROM yellow
