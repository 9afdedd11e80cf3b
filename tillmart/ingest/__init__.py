"""CSV ingestion and file delivery auditing."""
