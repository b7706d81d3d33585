"""Column functions: index conversion, health categories, rounding and calendar fields."""
