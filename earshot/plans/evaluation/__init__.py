"""Evaluation of a saved model's click coverage and prediction quality."""
