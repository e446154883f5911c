"""Generic DataFrame operators that do not depend on loan table or column names."""
