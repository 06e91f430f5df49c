"""External I/O: tables, file systems and remote services."""
