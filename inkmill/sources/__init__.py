"""Input readers and output storage that make an interrupted job safe to rerun."""
