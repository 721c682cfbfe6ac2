"""Reusable skew-safe DataFrame transformations. None sends all of a hot key's rows to one task."""
