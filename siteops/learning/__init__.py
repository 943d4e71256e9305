"""Models trained on sensor readings: usage clustering, maintenance risk and fuel imputation."""
