"""Type-ahead search of customer and visitor ids, backed by a persisted index."""
