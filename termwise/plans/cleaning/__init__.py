"""Clean raw records into one typed row per student and level."""
