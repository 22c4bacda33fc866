"""Models that are fitted on ingested data, saved, and applied to new data."""
