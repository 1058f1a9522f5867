"""Generic DataFrame operators: profiling, dimensions, measures, reports and graphs."""
