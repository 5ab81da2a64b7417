"""Graph analytics on zones connected by trips, and on chains of back-to-back trips."""
