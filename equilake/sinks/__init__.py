"""Writers for the lake's tables."""
