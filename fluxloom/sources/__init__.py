"""I/O for input tables, feed payloads, archive folders, exports and incrementally updated tables."""
