"""Incremental updates to stored tables from late-arriving deliveries, at a cost proportional to delivery size."""
