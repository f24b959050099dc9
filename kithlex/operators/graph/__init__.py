"""Graph algorithms for analyzing the network structure that drives and limits recommendations."""
