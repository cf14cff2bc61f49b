"""DataFrame transformations that implement the logic of every job."""
