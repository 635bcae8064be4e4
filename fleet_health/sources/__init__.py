"""Table and file readers and writers, model storage and the shared output folder."""
