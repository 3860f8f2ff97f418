"""DataFrame-to-DataFrame operators on the weather tables."""
