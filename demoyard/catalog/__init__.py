"""Demo catalog listing, lookup and configuration parsing."""
