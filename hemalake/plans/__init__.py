"""Registry pipelines that compose the operators using the registry's column names and rules."""
