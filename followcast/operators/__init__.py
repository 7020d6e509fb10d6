"""DataFrame -> DataFrame building blocks of the ranking workload."""
