"""Input schemas and I/O for source files, persisted tables and scratch storage."""
