"""SQL expressions for statistics that must not propagate NaN or infinity."""


def is_finite(number: str) -> str:
    """Return a SQL predicate: true if finite, false for NaN or infinity, null for null."""
    return f"(abs(double({number})) < double('inf'))"


def finite(number: str) -> str:
    """Cast to double, replacing non-finite values with null. Adding zero turns -0.0 into 0.0."""
    return f"if({is_finite(number)}, double({number}) + 0D, NULL)"


def deviation(number: str) -> str:
    """Build a sample standard deviation aggregate: 0 for one value, null for no values."""
    return f"if(count({number}) = 1, 0D, stddev_samp({number}))"


def correlation(left: str, right: str) -> str:
    """Build a Pearson correlation aggregate over non-null pairs; null if either is constant."""
    x = f"if({right} IS NULL, NULL, {left})"
    y = f"if({left} IS NULL, NULL, {right})"
    return (
        f"if(min({x}) < max({x}) AND min({y}) < max({y}),"
        f" try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
    )


def round_to_decimals(number: str, decimals: int) -> str:
    """Round a double to ``decimals`` places, avoiding the BigDecimal overhead of ``bround``."""
    return f"(rint({number} * 1e{decimals}) / 1e{decimals} + 0D)"
