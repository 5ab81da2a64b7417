"""Data quality audits for delivery problems beyond those the row contract rejects."""
