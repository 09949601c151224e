"""DataFrame -> DataFrame building blocks of the influence study."""
