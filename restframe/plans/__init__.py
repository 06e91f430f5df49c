"""Reusable query plan patterns that keep tasks balanced when keys are skewed."""
