"""Jobs and queries on the send log."""
