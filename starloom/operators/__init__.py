"""DataFrame operators: ``DataFrame -> DataFrame`` functions for ``transform``."""
