"""DataFrame operators: history segmentation, preparation, profiles, fleet state, models."""
