"""DataFrame operators: feed normalisation, checks, admission, cascades, graphs, estimates."""
