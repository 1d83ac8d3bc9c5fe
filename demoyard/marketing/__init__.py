"""The email campaign demo: raw data cleaning, gold tables and models."""
