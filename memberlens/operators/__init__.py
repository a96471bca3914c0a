"""DataFrame-in, DataFrame-out operators of member analytics."""
