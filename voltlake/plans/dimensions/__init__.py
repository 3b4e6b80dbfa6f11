"""Jobs that build and maintain the time, price and location dimensions."""
