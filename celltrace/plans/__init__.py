"""Reports and whole jobs assembled from the operators."""
