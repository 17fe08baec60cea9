"""DataFrame -> DataFrame building blocks of the recipe jobs."""
