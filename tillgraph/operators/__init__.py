"""DataFrame-to-DataFrame operators of the purchase graph."""
