"""Training and inference for decision trees stored as node tables."""
