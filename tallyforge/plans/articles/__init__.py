"""Encyclopedia article jobs: XML export ingestion and word, link and topic analysis."""
