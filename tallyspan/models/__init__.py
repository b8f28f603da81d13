"""Models trained on usage events, each with an evaluation report."""
