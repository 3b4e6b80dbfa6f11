"""Jobs that apply the electrical, weather and price formulas to the source feeds."""
