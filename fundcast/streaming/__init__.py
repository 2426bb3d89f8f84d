"""Incremental upkeep: a checkpointed stream of route-by-day totals and the
watermarked upsert of the daily series table."""
