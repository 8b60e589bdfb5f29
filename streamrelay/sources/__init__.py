"""Reading and writing topics and the project's tables."""
