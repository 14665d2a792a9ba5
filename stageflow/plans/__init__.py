"""Dataset-level jobs: load, export and analysis, plus restartable runs of all three."""
