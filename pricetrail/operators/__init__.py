"""Generic DataFrame operators, independent of the product and price domain."""
