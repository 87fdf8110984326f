"""Fraud models: training, persistence, scoring, calibration and the model registry."""
