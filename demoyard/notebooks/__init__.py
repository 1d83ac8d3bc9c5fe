"""Decode, search, rewrite and re-encode notebooks exported as HTML pages."""
