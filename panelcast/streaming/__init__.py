"""Structured Streaming jobs that incrementally update tables as reports and files arrive.

Corrections can arrive years after the month they apply to, so no job uses a watermark or drops late data.
"""
