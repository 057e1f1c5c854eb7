"""DataFrame-in, DataFrame-out operators of the model lifecycle."""
