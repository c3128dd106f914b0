"""DataFrame-to-DataFrame operators of the warehouse, the stream and the checks."""
