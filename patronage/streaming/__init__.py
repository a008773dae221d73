"""Tables updated incrementally from streaming file sources."""
