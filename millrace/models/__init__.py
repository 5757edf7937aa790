"""Model fitting and scoring: Spark aggregates statistics over all rows, and local solvers fit weights from them."""


class ConvergenceError(ArithmeticError):
    """A solver reached its iteration limit before converging."""
