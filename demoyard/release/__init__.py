"""Demo release tooling: test jobs, packages, sites and the release log."""
