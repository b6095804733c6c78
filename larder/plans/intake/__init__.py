"""Ingestion of unquoted TSV files whose headers vary by sender."""
