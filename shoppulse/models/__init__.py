"""Scoring, segmentation and forecasting models trained on the data feeds."""
