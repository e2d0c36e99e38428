"""Equal-width binning closed on the right."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_bin(x: Column, lo: Column, hi: Column, n: int) -> Column:
    """Bin 1..n of x over [lo, hi]: max(1, ceil((x - lo) * n / (hi - lo))), exact in integers.

    Bins are closed on the right, so lo falls in bin 1 and hi in bin n; a constant range gives bin 1.
    """
    a = (x.cast("long") - lo.cast("long")) * F.lit(n).cast("long")
    b = hi.cast("long") - lo.cast("long")
    shifted = a + b - F.lit(1)
    # Exact ceiling division for a >= 0 and b > 0: the remainder is removed before dividing.
    ceil = ((shifted - F.pmod(shifted, b)) / b).cast("long")
    return F.when(b == 0, F.lit(1)).otherwise(F.greatest(F.lit(1).cast("long"), ceil)).cast("int")
