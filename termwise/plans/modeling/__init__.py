"""Build the dimensions, the fact table and its financial measures from standardized enrollments."""
