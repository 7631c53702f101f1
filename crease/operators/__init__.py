"""DataFrame-to-DataFrame operators on the cricket tables."""
