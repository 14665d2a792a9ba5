"""Models trained on the tables: predictions, recommendations, skill profiles and judge calibration."""
