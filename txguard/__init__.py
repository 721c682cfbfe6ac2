"""Batch and streaming fraud detection for wallet payments, built on PySpark."""

from txguard.settings import Rules, StreamTiming

__all__ = ["Rules", "StreamTiming"]
