"""DataFrame transformations shared across jobs, each resilient to skew from a single hot key."""
