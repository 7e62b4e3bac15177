"""Jobs grouped by business domain. They take DataFrames, output paths and settings."""
