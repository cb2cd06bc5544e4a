"""Convert raw exports into typed, deduplicated tables and report what was changed."""
