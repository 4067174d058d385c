"""Where tables come from and where they go: landing tables, feeds, CSV and stored tables."""
