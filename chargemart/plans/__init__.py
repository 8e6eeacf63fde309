"""Load plans: from source files to staging, and from staging to the star schema."""
