"""Training, tuning, inspection and scoring of age estimation models."""
