"""Readers of landed data: bar extractions, API responses and pushed payloads."""
