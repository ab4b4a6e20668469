"""Training, importing, refreshing and tuning models."""
