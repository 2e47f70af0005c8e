"""Student retention and dropout analyses over the loaded warehouse."""
