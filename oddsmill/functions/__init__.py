"""Column expressions that use only built-in Spark functions and are safe under ANSI mode."""
