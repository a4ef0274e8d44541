"""DataFrame transformations that are independent of storage paths and chain with ``DataFrame.transform``."""
