"""Build, decode, key and upsert prediction events."""
