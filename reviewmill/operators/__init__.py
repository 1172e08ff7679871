"""DataFrame transformations, model fitting and metrics, independent of where the input is stored."""
