"""Debt and tuition loss analyses over the loaded warehouse."""
