"""Export readers and table storage."""
