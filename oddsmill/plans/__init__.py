"""Jobs and reports implemented as DataFrame transformations."""
