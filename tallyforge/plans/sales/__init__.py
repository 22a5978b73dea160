"""Video game sales: file ingestion and reports on publishers, consoles and titles."""
