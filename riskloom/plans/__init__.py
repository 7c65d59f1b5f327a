"""Composed credit jobs: numeric repair, cleaning, encoding, training and scoring."""
