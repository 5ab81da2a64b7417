"""Analytical reports over accepted trips, for analyses that need a finer grain than the marts provide."""
