"""Structured Streaming jobs that update tables incrementally as files arrive.

Rows can arrive days late and must still be processed, so a watermark cannot bound the state store.
The jobs keep their state in tables instead, and each micro-batch writes only what it changes.
"""
