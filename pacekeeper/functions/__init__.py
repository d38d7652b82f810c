"""Column functions: JSON checks and field reads, request paths, UTC time helpers."""
