"""Table loading with declared schemas and the writers/readers the model publishes with."""
