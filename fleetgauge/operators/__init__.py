"""DataFrame transformations that compose with each other and with plain Spark code."""
