"""Friend recommendations from adjacency lists and edge tables."""

# Default number of recommendations per user.
DEFAULT_TOP_K = 10
