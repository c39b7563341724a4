"""Training, scoring, evaluation and persistence of match outcome and goal models."""
