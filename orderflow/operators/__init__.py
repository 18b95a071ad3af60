"""DataFrame-to-DataFrame operators over topic logs and current tables."""
