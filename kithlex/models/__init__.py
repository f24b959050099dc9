"""Models trained on the friendship network, word counts and run log."""
