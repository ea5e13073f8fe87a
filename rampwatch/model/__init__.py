"""Flight difficulty model: MLlib gradient-boosted trees, calibration and explanations."""
