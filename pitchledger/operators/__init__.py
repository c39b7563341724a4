"""DataFrame transformations, independent of storage paths and usable with ``DataFrame.transform``."""
