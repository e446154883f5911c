"""Credit risk transformations that apply the operators to the loan tables. They take DataFrames, not paths."""
