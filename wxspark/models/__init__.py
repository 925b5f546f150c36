"""Spark ML jobs over the observation history."""
