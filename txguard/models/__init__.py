"""Scoring and segmentation models for fraud that static rules cannot capture."""
