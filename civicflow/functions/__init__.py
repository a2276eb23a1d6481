"""Column -> Column functions: text cleaning, values and dates, coordinates."""
