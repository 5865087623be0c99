"""General-purpose DataFrame operators not built into Spark, designed to handle data skew from hot keys."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm fails to converge."""
