SELECT source.*, rejection_reason FROM yellow WHERE NOT ok
