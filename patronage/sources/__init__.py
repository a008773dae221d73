"""Input schemas, readers and table storage."""
