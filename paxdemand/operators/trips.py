"""Connections inside one booking: trip continuation and hub transfers.

Both work on a line's legs in departure order with array lambdas, so they add
no shuffle before the final deduplication.  Times are read only from the
strict UTC form; a leg with another form ends a trip or is not a transfer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paxdemand.functions.times import epoch_micros

DAY_MICROS = 24 * 3600 * 1_000_000


def trip_end_destination(flights: Column, start_index: Column, max_gap_hours: float = 24.0,
                         min_gap_hours: float | None = None) -> Column:
    """Destination of the last leg of the connecting trip that starts at
    ``start_index`` (0-based) of ``flights``.

    The trip continues with the next leg while that leg's origin equals the
    current destination and it departs at most ``max_gap_hours`` after the
    current arrival (and at least ``min_gap_hours``, if given); otherwise it ends.
    """
    gap = F.lit(int(max_gap_hours * 3600 * 1_000_000))
    first = F.get(flights, start_index)
    rest = F.slice(flights, start_index + 2, F.greatest(F.size(flights) - start_index - 1, F.lit(0)))
    init = F.struct(
        first["destination"].alias("dest"),
        epoch_micros(first["arrival_date"]).alias("arr"),
        F.lit(False).alias("done"),
    )

    def step(acc: Column, leg: Column) -> Column:
        dep = epoch_micros(leg["departure_date"])
        goes_on = (
            ~acc["done"]
            & (leg["origin"] == acc["dest"])
            & acc["arr"].isNotNull()
            & dep.isNotNull()
            & (dep <= acc["arr"] + gap)
            & (F.lit(True) if min_gap_hours is None else dep >= acc["arr"] + int(min_gap_hours * 3600 * 1_000_000))
        )
        goes_on = F.coalesce(goes_on, F.lit(False))
        return F.when(
            goes_on,
            F.struct(
                leg["destination"].alias("dest"),
                epoch_micros(leg["arrival_date"]).alias("arr"),
                F.lit(False).alias("done"),
            ),
        ).otherwise(F.struct(acc["dest"].alias("dest"), acc["arr"].alias("arr"), F.lit(True).alias("done")))

    return F.aggregate(rest, init, step)["dest"]


def transfer_pairs(flights: Column, carrier: str, max_gap_hours: float = 24.0) -> Column:
    """Consecutive leg pairs (``inbound``, ``onward``) that connect.

    The inbound leg's destination equals the onward leg's origin, the onward
    airline is ``carrier`` and it departs 0 to ``max_gap_hours`` after the
    inbound arrival.  Whether the connecting airport is a hub is decided by
    the caller (a join with the hub airports).
    """
    n = F.size(flights)
    pairs = F.arrays_zip(
        F.slice(flights, 1, F.greatest(n - 1, F.lit(0))).alias("inbound"),
        F.slice(flights, 2, F.greatest(n - 1, F.lit(0))).alias("onward"),
    )
    gap = F.lit(int(max_gap_hours * 3600 * 1_000_000))

    def ok(p: Column) -> Column:
        a, b = p["inbound"], p["onward"]
        wait = epoch_micros(b["departure_date"]) - epoch_micros(a["arrival_date"])
        return F.coalesce(
            (a["destination"] == b["origin"])
            & (b["airline"] == F.lit(carrier))
            & (wait >= 0)
            & (wait <= gap),
            F.lit(False),
        )

    return F.filter(pairs, ok)
