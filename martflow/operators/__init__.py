"""DataFrame-to-DataFrame operators: the data work of the library."""
