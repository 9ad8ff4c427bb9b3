"""Batch processing of the order change feed (CDC): upserts, status history and snapshot diffs."""
