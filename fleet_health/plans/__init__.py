"""Named jobs: each reads the fleet tables from a folder and returns its result DataFrame."""
