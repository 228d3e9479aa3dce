"""Price models: features, encoding, learners, validation and metrics."""
