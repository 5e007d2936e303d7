"""Purchase-propensity models on MLlib: training data, fitting, storage and monitoring."""
