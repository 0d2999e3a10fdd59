"""DataFrame transformations for parsing, capping, scaling, profiling and evaluation."""
