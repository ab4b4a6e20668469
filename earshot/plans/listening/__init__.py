"""Play and click log analytics that do not require a model."""
