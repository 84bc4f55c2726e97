"""Model training jobs, evaluated on held-out data where possible."""
