"""Fit, save, apply and explain the frequency, severity and fraud models."""
