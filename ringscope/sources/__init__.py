"""Declared table schemas, reads, change-feed reads and versioned publishing."""
