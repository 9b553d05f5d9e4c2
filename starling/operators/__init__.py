"""DataFrame operators: dimensional modelling, quality checks, history, graphs, spatial joins."""
