"""DataFrame transformations that implement the job steps."""
