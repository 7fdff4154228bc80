"""DataFrame -> DataFrame operators. Column names are arguments; clocks are passed in."""
