"""Migration rules, implemented as DataFrame transformations that don't publish any output."""
