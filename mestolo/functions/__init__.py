"""Column-level helpers: quantity split, text tidying and HTML page parts."""
