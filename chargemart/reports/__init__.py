"""Live reports and dashboard feeds, computed directly from the star schema."""
