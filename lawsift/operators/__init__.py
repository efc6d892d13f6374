"""DataFrame -> DataFrame building blocks of the four job families."""
