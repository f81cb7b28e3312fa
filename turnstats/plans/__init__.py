"""Jobs: each reads the staged tables from a data folder and returns a DataFrame."""
