"""Source schemas, file readers and shared storage utilities."""
