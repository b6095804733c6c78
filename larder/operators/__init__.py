"""Generic DataFrame operators, independent of the food product domain."""
