"""Models trained on daily bars."""


class ConvergenceWarning(RuntimeWarning):
    """Training reached its iteration limit before converging. The result is usable but suboptimal."""
