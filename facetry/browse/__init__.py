"""Query a view, either one request at a time or in batch from a request log."""
