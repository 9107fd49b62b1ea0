"""Calibration and validation of KRI thresholds and weights."""
