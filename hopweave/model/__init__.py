"""Model parameters and the numerical kernels that Spark tasks run on their graph partitions."""
