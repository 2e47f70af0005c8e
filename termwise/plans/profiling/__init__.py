"""Raw data quality checks: column profiles, conflicts, misspellings, entity resolution and anomaly detection."""
