"""Price expressions: annualising, price classes, NaN handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price-class boundaries in annual GBP: below the first is Cheap, below the second Average.
CHEAP_BELOW = 8000.0
AVERAGE_BELOW = 20000.0
PRICE_CLASSES = ["Cheap", "Average", "Expensive"]


def nan_to_null(col) -> Column:
    """NaN becomes NULL, so Spark's NaN ordering never leaks into comparisons."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def annualize_price(amount, frequency) -> Column:
    """Annual amount from an advertised amount and its (case-sensitive) frequency.

    monthly x12, weekly (amount / 7) x 365, daily x365, quarterly x4; any other
    frequency, NULL included, leaves the amount unchanged.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    f = F.col(frequency) if isinstance(frequency, str) else frequency
    return (F.when(f == "monthly", a * 12.0)
            .when(f == "weekly", (a / 7.0) * 365.0)
            .when(f == "daily", a * 365.0)
            .when(f == "quarterly", a * 4.0)
            .otherwise(a))


def label_price(price) -> Column:
    """Cheap below 8,000, Average below 20,000, else Expensive; NULL stays NULL."""
    p = F.col(price) if isinstance(price, str) else price
    return (F.when(p < CHEAP_BELOW, "Cheap").when(p < AVERAGE_BELOW, "Average")
            .when(p.isNotNull(), "Expensive"))


def monthly_price(price) -> Column:
    p = F.col(price) if isinstance(price, str) else price
    return p / 12.0


def flag_to_int(flag) -> Column:
    """True -> 1; False or NULL -> 0."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c, 1).otherwise(0).cast("int")
