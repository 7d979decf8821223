"""DataFrame transformations that return DataFrames or small fitted objects."""
