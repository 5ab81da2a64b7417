"""Reusable DataFrame transformations: the data contract, silver layer, marts, checks and skew-resistant primitives."""
