"""Notification audience selection and offline evaluation of its click-through rate."""
