"""Data ingestion: file conversion, warehouse storage and loads, and the restartable full build."""
