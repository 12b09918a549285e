"""Change history for catalog entries, scores and ranks."""
