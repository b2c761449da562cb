"""Native Spark column expressions that support streaming and never raise on invalid input."""
