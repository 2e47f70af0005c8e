"""Structured Streaming jobs that incrementally update tables from uploads, deliveries and facts.

Corrections can arrive months late and must still be applied, so no stream uses a watermark. State is
therefore one small row per delivery or enrollment, stored in RocksDB under the recommended session settings.
"""
