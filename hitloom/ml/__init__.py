"""K-means, isolation forest, and conversion classifiers with their evaluation."""
