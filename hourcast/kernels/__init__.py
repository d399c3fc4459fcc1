"""Small routines that run on executors for operations with no built-in Spark expression."""
