"""Feature preparation, class balancing, fitting and tuning, on top of MLlib."""
