"""Reports, whole jobs and loaders assembled from the operators."""
