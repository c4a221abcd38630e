"""DataFrame operators of the four phases: features, survival, decisions, experiment."""
