"""DataFrame-to-DataFrame steps of the reputation workload."""
