"""The sales model: transformations from raw feeds to cleansed tables to a star schema."""
