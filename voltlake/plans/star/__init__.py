"""Jobs that load, denormalize and validate the star schema."""
