"""Model training, calibration and explainability utilities shared by the domain packages."""
