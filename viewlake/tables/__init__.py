"""Create, write and safely update catalog tables."""
