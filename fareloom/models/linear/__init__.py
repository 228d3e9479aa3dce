"""Linear regression models: least squares and lasso."""
