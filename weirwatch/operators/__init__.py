"""DataFrame transformations and estimators that are independent of storage paths."""
