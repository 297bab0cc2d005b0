"""DataFrame operators: links, folder trees, file planning, graphs and profiling."""
