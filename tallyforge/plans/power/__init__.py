"""Sensor quality, energy usage and ML models based on per-minute building readings."""
