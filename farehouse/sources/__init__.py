"""File I/O for the raw zone, the warehouse, lookups and exports."""
