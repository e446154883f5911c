"""Training, tuning, saving and applying default-risk models."""
