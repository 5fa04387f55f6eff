"""The discovery classifier: training, calibration, scoring and evaluation."""
