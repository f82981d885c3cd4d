"""Data sources and storage: landing directories, input tables and the versioned store."""
