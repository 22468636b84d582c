"""Tables updated incrementally as new files arrive."""
