"""Structured Streaming jobs that keep stored tables in sync with their batch models as files arrive.

Billing and usage rows can arrive months late and must still be processed, so no job uses a watermark.
"""
