"""Exact quantiles with linear interpolation, in bounded memory per task.

For a column of n values and probability p the result interpolates the
values at ranks floor(p (n-1)) and ceil(p (n-1)) of the ascending order. Each
wanted rank is found by narrowing an open value interval that contains it:

1. a Greenwald-Khanna sketch (``percentile_approx``, rank error n/accuracy)
   of the values still inside the interval proposes two values a < b around
   the rank;
2. exact counts of the values under and at-or-under a and b settle the rank
   when it falls on a or b, or else narrow the interval to (a, b) (when the
   sketch missed, the interval is kept and the sketch made finer);
3. once an interval holds at most ``collect_limit`` values (200,000 by default) they are gathered,
   sorted, and the rank is read off.

Every round is two distributed aggregates over the table for all wanted
ranks of all columns at once, and a round shrinks an interval by about
accuracy / 4, so a trillion values need three or four rounds. No task ever
holds more than ``collect_limit`` values or a sketch of ``accuracy`` entries,
unlike an exact percentile that merges a value-to-count map of the whole
column in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _clean(c: str) -> Column:
    d = F.col(c).cast("double")
    return F.when(~F.isnan(d), d)


def _inside(x: Column, t: dict) -> Column:
    cond = x.isNotNull()
    if t["lo"] is not None:
        cond = cond & (x > t["lo"])
    if t["hi"] is not None:
        cond = cond & (x < t["hi"])
    return cond


def _at(values: Column, places: list[int]) -> Column:
    """The elements at some places, so that the whole list never leaves its task."""
    return F.transform(F.array(values), lambda v: F.array(*[F.get(v, F.lit(k)) for k in places]))[0]


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], *,
                    accuracy: int = 10000, collect_limit: int = 200_000,
                    max_rounds: int = 16) -> dict[str, dict]:
    """{column: {"n": count, p: quantile or None}} for every column and probability.

    Brackets are open intervals (lo, hi) holding ``inside`` values with
    ``below`` values at or under lo; a proposal (a, b) from the sketch is
    checked with counts of values under and at-or-under each end, which also
    settles ranks that fall on a or b themselves, so repeated values never
    stall the narrowing.
    """
    counts = df.agg(*[F.count(_clean(c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    result: dict[str, dict] = {c: {"n": counts[f"n{i}"]} for i, c in enumerate(columns)}
    targets: dict[tuple[str, int], dict] = {}
    for c in columns:
        n = result[c]["n"]
        for p in probs:
            if n:
                pos = p * (n - 1)
                for r in {math.floor(pos), math.ceil(pos)}:
                    targets.setdefault((c, r), {"lo": None, "hi": None, "below": 0, "inside": n,
                                                "acc": accuracy})
    values: dict[tuple[str, int], float] = {}
    for _ in range(max_rounds):
        pending = [k for k in targets if k not in values]
        if not pending:
            break
        aggs: list[Column] = []
        gathered: dict[tuple, list[int]] = {}
        for j, (c, r) in enumerate(pending):
            t, x = targets[(c, r)], _clean(c)
            inside = F.when(_inside(x, t), x)
            if t["inside"] <= collect_limit:
                # Ranks of one column inside the same interval share one gathered list.
                gathered.setdefault((c, t["lo"], t["hi"]), []).append(r - t["below"])
            else:
                q = (r - t["below"]) / max(t["inside"] - 1, 1)
                eps = 2.0 / t["acc"]
                aggs.append(F.percentile_approx(inside, [max(0.0, q - eps), min(1.0, q + eps)], t["acc"])
                            .alias(f"v{j}"))
        for g, ((c, lo, hi), places) in enumerate(gathered.items()):
            inside = F.when(_inside(_clean(c), {"lo": lo, "hi": hi}), _clean(c))
            aggs.append(_at(F.sort_array(F.collect_list(inside)), places).alias(f"g{g}"))
        row = df.agg(*aggs).first()
        found = {(*key, place): v for g, (key, places) in enumerate(gathered.items()) for place, v in zip(places, row[f"g{g}"])}
        proposals = {}
        for j, key in enumerate(pending):
            t = targets[key]
            if t["inside"] <= collect_limit:
                values[key] = found[key[0], t["lo"], t["hi"], key[1] - t["below"]]
            else:
                proposals[key] = tuple(row[f"v{j}"])
        if not proposals:
            continue
        keys = list(proposals)
        checks = []
        for j, (c, r) in enumerate(keys):
            a, b = proposals[(c, r)]
            x = _clean(c)
            checks += [F.count(F.when(x < a, 1)).alias(f"la{j}"), F.count(F.when(x <= a, 1)).alias(f"ea{j}"),
                       F.count(F.when(x < b, 1)).alias(f"lb{j}"), F.count(F.when(x <= b, 1)).alias(f"eb{j}")]
        row = df.agg(*checks).first()
        for j, key in enumerate(keys):
            r, t = key[1], targets[key]
            a, b = proposals[key]
            la, ea, lb, eb = row[f"la{j}"], row[f"ea{j}"], row[f"lb{j}"], row[f"eb{j}"]
            if r < la or r >= eb:
                t["acc"] *= 10
            elif r < ea:
                values[key] = a
            elif r >= lb:
                values[key] = b
            else:
                t.update(lo=a, hi=b, below=ea, inside=lb - ea)
    missing = [k for k in targets if k not in values]
    if missing:
        raise RuntimeError(f"quantile ranks not resolved: {missing[:5]}")
    for c in columns:
        n = result[c]["n"]
        for p in probs:
            if not n:
                result[c][p] = None
                continue
            pos = p * (n - 1)
            a, b = values[(c, math.floor(pos))], values[(c, math.ceil(pos))]
            result[c][p] = a + (pos - math.floor(pos)) * (b - a)
    return result
