"""Integrity reports on warehouse constraint violations and on business rules that the constraints do not cover."""
