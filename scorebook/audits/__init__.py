"""Data-quality checks of the feeds and the stored tables."""
