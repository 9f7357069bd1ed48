"""Training, inference and evaluation for the track-condition classifier."""
