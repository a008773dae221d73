"""Text corpus preparation for language model training: extraction, filtering, deduplication and packing."""
