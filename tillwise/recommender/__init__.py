"""Member-by-category scores: training, business rules and evaluation."""
