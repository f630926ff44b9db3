"""Positions of all matches of a pattern, by column functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def running_sums(values: Column) -> Column:
    """Inclusive running sums of an array, in a logarithmic number of passes:
    pass k adds to each element the one 2^k places before it."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    back = lambda k: F.call_function("shiftleft", F.lit(1), k)
    add = lambda sums, k: F.transform(
        sums, lambda x, i: x + F.when(i >= back(k), F.get(sums, i - back(k))).otherwise(0))
    return F.aggregate(steps, values, add)


def spans(text: Column, pattern: str, values: Column, before: int = 0) -> Column:
    """``start``, ``end`` (code points, end exclusive) and ``value`` of every match,
    where ``values`` holds the matches.  The pieces between matches give the
    places.  With ``before``, so many characters ahead of the match come along as
    ``before``, earlier matches among them."""
    pieces = F.split(text, pattern, -1)
    made = F.arrays_zip(pieces.alias("piece"), values.alias("value"))
    steps = F.transform(made, lambda x: F.length(x["piece"]) + F.coalesce(F.length(x["value"]), F.lit(0)))
    if before:
        # Every match has a character at least, so that as many matches back are enough.
        tails = F.transform(made, lambda x: F.right(F.concat(x["piece"], F.coalesce(x["value"], F.lit(""))), F.lit(before)))
        ahead = F.transform(F.array(tails), lambda t: F.transform(t, lambda _, i: F.array_join(
            F.slice(t, F.greatest(i - (before - 1), F.lit(1)), F.least(i, F.lit(before))), "")))[0]
        made = F.arrays_zip(pieces.alias("piece"), values.alias("value"), ahead.alias("ahead"))
    fields = lambda x, end: [(end - F.length(x["value"])).alias("start"), end.alias("end"), x["value"].alias("value"),
                             *([F.right(F.concat(x["ahead"], x["piece"]), F.lit(before)).alias("before")] if before else [])]
    both = F.zip_with(made, running_sums(steps), lambda x, end: F.struct(*fields(x, end)))
    return F.filter(both, lambda x: x["value"].isNotNull())
