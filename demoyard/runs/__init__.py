"""Test run history and how it relates to repository commit history."""
