"""Jobs that build and maintain fact tables."""
