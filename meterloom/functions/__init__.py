"""Native Spark column expressions. Results are independent of the session time zone and ANSI mode."""
