"""Fare models, trained and scored on Spark."""
