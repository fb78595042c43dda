"""Structured Streaming jobs that incrementally update tables as ledger rows and uploads arrive.

Ledger rows can arrive days late and must never be dropped, so none of these jobs uses a watermark.
"""
