"""Table operators: ``DataFrame -> DataFrame`` steps of the pricing jobs."""
