"""Panel regressions from distributed sufficient statistics.

Two-way effects (entity + period). The period dimension is small (survey years), the entity
dimension is large. Absorbing the entity effects leaves a periods-by-periods system

    A b = r,   A = sum_i [diag(n_i.) - n_i. n_i.' / n_i],   r = S. - sum_i n_i. * mean_i(v)

whose pieces are summed over per-(entity, period) cells, batch by batch (pandas inside the task), so a task
holds one batch of cells at a time and no pairs are emitted. The driver
solves the small system; entity effects follow from one more aggregation. Fitted values
``a_i + b_t`` are unique even when the effects are not (disconnected panels).

Random intercepts (REML). With ``V_i = s_e^2 (I + theta J)`` the restricted likelihood depends on the
data only through X'X, X'y, y'y and, per distinct group size n, sums of s_i s_i', s_i sy_i and sy_i^2
(s_i = column sums of X in group i). Those are accumulated on executors; the one-parameter search
over theta runs on the driver over matrices of the size of the design.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _periods(df: DataFrame, period: str) -> list:
    """The distinct periods in order; the absorbed system has one row and column for each."""
    return sorted(r[0] for r in df.select(period).distinct().collect())


def _absorb_partials(cells: DataFrame, entity: str, period_index: dict, variables: Sequence[str]) -> tuple:
    """Sum A and r over all entities, computing per-partition partials on executors."""
    t = len(period_index)
    k = len(variables)
    index_items = list(period_index.items())
    schema = T.StructType([T.StructField("a", T.ArrayType(T.DoubleType())), T.StructField("r", T.ArrayType(T.DoubleType()))])

    def partial(batches):
        pos = dict(index_items)
        a, r = np.zeros((t, t)), np.zeros((k, t))

        def add(pdf: pd.DataFrame) -> None:
            """Add whole entities, as a dense (entities x periods) matrix; a NULL entity is one of its own."""
            codes, found = pd.factorize(pdf["__e"], use_na_sentinel=False)
            cols = pdf["__p"].map(pos).to_numpy(dtype=np.int64)
            w = np.zeros((len(found), t))
            np.add.at(w, (codes, cols), pdf["__n"].to_numpy(dtype=float))
            ni = w.sum(axis=1)
            a[:] += np.diag(w.sum(axis=0)) - (w / ni[:, None]).T @ w
            for j, v in enumerate(variables):
                sv = np.zeros((len(found), t))
                np.add.at(sv, (codes, cols), pdf[f"__s_{v}"].to_numpy(dtype=float))
                r[j] += sv.sum(axis=0) - (w * (sv.sum(axis=1) / ni)[:, None]).sum(axis=0)

        # Cells come sorted by entity, at most one for each period: the last entity of a batch may go on in the next.
        left = None
        for pdf in batches:
            pdf = pdf if left is None else pd.concat([left, pdf], ignore_index=True)
            last = pdf["__e"].iloc[-1] if len(pdf) else None
            open_ = pdf["__e"].isna() if pd.isna(last) else pdf["__e"] == last
            left = pdf[open_]
            if not open_.all():
                add(pdf[~open_])
        if left is not None and len(left):
            add(left)
        yield pd.DataFrame({"a": [a.ravel().tolist()], "r": [r.ravel().tolist()]})

    parts = (
        cells.select(F.col(entity).alias("__e"), "__p", "__n", *[f"__s_{v}" for v in variables])
        .repartition(F.col("__e"))
        .sortWithinPartitions("__e")
        .mapInPandas(partial, schema)
    )
    sums = _sum_arrays(parts, {"a": t * t, "r": k * t})
    return sums["a"].reshape(t, t), sums["r"].reshape(k, t)


def _sum_arrays(parts: DataFrame, sizes: dict[str, int]) -> dict[str, np.ndarray]:
    """The element-wise sums of array columns, added up on executors; ``sizes`` gives the length of each."""
    columns = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("values")) for c in sizes])
    entries = parts.select(F.inline(columns)).select("name", F.posexplode("values").alias("at", "value"))
    out = {c: np.zeros(n) for c, n in sizes.items()}
    for name, at, total in entries.groupBy("name", "at").agg(F.sum("value")).collect():
        out[name][at] = total
    return out


def two_way_effects(df: DataFrame, variables: Sequence[str], entity: str, period: str):
    """Period effects ``b[v]`` and a DataFrame of entity effects ``a_<v>`` for each variable.

    Returns ``(periods, b, entity_effects)`` where ``b`` has one row per variable.
    """
    periods = _periods(df, period)
    period_index = {p: i for i, p in enumerate(periods)}
    cells = df.groupBy(entity, F.col(period).alias("__p")).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(v).alias(f"__s_{v}") for v in variables]
    ).checkpoint(eager=True)
    a, r = _absorb_partials(cells, entity, period_index, variables)
    b = np.linalg.lstsq(a, r.T, rcond=None)[0].T if len(periods) else np.zeros((len(variables), 0))
    spark = df.sparkSession
    # One row per period: bounded by the period domain.
    b_rows = [(p, *[float(b[j, i]) for j in range(len(variables))]) for i, p in enumerate(periods)]
    b_schema = T.StructType(
        [T.StructField("__p", df.schema[period].dataType)] + [T.StructField(f"__b_{v}", T.DoubleType()) for v in variables]
    )
    b_df = F.broadcast(spark.createDataFrame(b_rows, b_schema))
    with_b = cells.join(b_df, "__p")
    ent = with_b.groupBy(entity).agg(
        F.sum("__n").alias("__ni"),
        *[(F.sum(f"__s_{v}") - F.sum(F.col("__n") * F.col(f"__b_{v}"))).alias(f"__num_{v}") for v in variables],
    )
    ent = ent.select(entity, *[(F.col(f"__num_{v}") / F.col("__ni")).alias(f"__a_{v}") for v in variables])
    return periods, b, b_df, ent


def two_way_fitted(df: DataFrame, y: str, entity: str, period: str, out: str = "fitted") -> DataFrame:
    """``df`` with the least-squares fit of ``y`` on entity and period effects."""
    _, _, b_df, ent = two_way_effects(df, [y], entity, period)
    joined = df.join(ent, entity, "left").join(b_df, df[period] == b_df["__p"], "left")
    return joined.withColumn(out, F.col(f"__a_{y}") + F.col(f"__b_{y}")).drop(f"__a_{y}", f"__b_{y}", "__p")


def within_two_way(df: DataFrame, y: str, xs: Sequence[str], entity: str, period: str, tol: float = 1e-9):
    """OLS of ``y`` on ``xs`` with entity and period effects absorbed.

    Returns ``(estimates, rows)``: a dict term -> coefficient, or None for a term that is collinear
    with the absorbed effects or with the terms before it.
    """
    variables = [y, *xs]
    _, _, b_df, ent = two_way_effects(df, variables, entity, period)
    joined = df.join(ent, entity, "left").join(b_df, df[period] == b_df["__p"], "left")
    resid = joined.select(*[(F.col(v) - F.col(f"__a_{v}") - F.col(f"__b_{v}")).alias(f"__r_{v}") for v in variables])
    sums = []
    for i, u in enumerate(variables):
        for w in variables[i:]:
            sums.append(F.sum(F.col(f"__r_{u}") * F.col(f"__r_{w}")).alias(f"{u}|{w}"))
    raw = [F.sum(F.col(v)).alias(f"raw1|{v}") for v in xs] + [F.sum(F.col(v) * F.col(v)).alias(f"raw2|{v}") for v in xs]
    stats = resid.agg(F.count(F.lit(1)).alias("__rows"), *sums).first().asDict()
    raw_stats = df.agg(*raw).first().asDict()
    rows = int(stats["__rows"])
    k = len(variables)
    g = np.zeros((k, k))
    for i, u in enumerate(variables):
        for j in range(i, k):
            val = stats[f"{u}|{variables[j]}"] or 0.0
            g[i, j] = g[j, i] = val
    accepted: list[int] = []
    for j, x in enumerate(xs, start=1):
        total_ss = (raw_stats[f"raw2|{x}"] or 0.0) - ((raw_stats[f"raw1|{x}"] or 0.0) ** 2) / max(rows, 1)
        cand = accepted + [j]
        sub = g[np.ix_(cand, cand)]
        if accepted:
            s = g[np.ix_(accepted, accepted)]
            left = g[j, j] - g[j, accepted] @ np.linalg.pinv(s) @ g[accepted, j]
        else:
            left = sub[-1, -1]
        if total_ss > 0 and left > tol * total_ss:
            accepted.append(j)
    est: dict[str, float | None] = {x: None for x in xs}
    if accepted:
        beta = np.linalg.solve(g[np.ix_(accepted, accepted)], g[accepted, 0])
        for j, coef in zip(accepted, beta):
            est[xs[j - 1]] = float(coef)
    return est, rows


def clustered_errors(df: DataFrame, y: str, xs: Sequence[str], entity: str, period: str, tol: float = 1e-9):
    """OLS of ``y`` on ``xs`` with entity and period effects, and standard errors clustered by entity.

    Returns ``({term: (estimate, std_error)}, entities)``. Both are None for a term that the other terms and the
    effects determine; the error is None as well when nothing is left to estimate it from. One aggregate per
    entity gives the sums that the errors are made of; only their totals reach the driver.
    """
    variables = [y, *xs]
    _, _, b_df, ent = two_way_effects(df, variables, entity, period)
    joined = df.join(ent, entity, "left").join(b_df, df[period] == b_df["__p"], "left")
    resid = joined.select(entity, *[(F.col(v) - F.col(f"__a_{v}") - F.col(f"__b_{v}")).alias(v) for v in variables])
    products = [F.sum(F.col(a) * F.col(b)) for a in variables for b in variables]
    raw = df.agg(*[F.var_pop(x) * F.count(x) for x in xs]).first()
    g = np.array([v or 0.0 for v in resid.agg(*products).first()]).reshape(len(variables), -1)
    beta = np.linalg.pinv(g[1:, 1:], rcond=tol) @ g[1:, 0]
    error = F.col(y) - sum((F.col(x) * float(b) for x, b in zip(xs, beta)), F.lit(0.0))
    size, alone = {}, {}
    for j, x in enumerate(xs, start=1):
        others = [k for k in range(1, len(variables)) if k != j]
        fit = np.linalg.pinv(g[np.ix_(others, others)], rcond=tol) @ g[others, j]
        left = g[j, j] - g[j, others] @ fit
        if left > tol * (raw[j - 1] or 0.0):
            size[x] = left
            alone[x] = F.col(x) - sum((F.col(variables[k]) * float(c) for k, c in zip(others, fit)), F.lit(0.0))
    of_entity = resid.groupBy(entity).agg(F.lit(1).alias("__one"), *[F.sum(z * error).alias(f"__{x}") for x, z in alone.items()])
    totals = of_entity.agg(F.count("__one").alias("n"), *[F.sum(F.col(f"__{x}") ** 2).alias(x) for x in alone]).first()
    out, n = {}, totals["n"]
    for j, x in enumerate(xs):
        known = x in size and n > 1 and totals[x] > 1e-20 * size[x] * g[0, 0]
        se = float(math.sqrt(totals[x] * n / (n - 1)) / size[x]) if known else None
        out[x] = (float(beta[j]) if x in size else None, se)
    return out, n


# ---------------------------------------------------------------------------------------------
# Random-intercept model (REML)


def _design_partials(df: DataFrame, y: str, xs: Sequence[str], group: str):
    """X'X, X'y, y'y, N and, per group size, the group-sum statistics (executor-side partials)."""
    p = len(xs)
    per_group = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("__n"), F.sum(y).alias("__sy"), *[F.sum(x).alias(f"__s{i}") for i, x in enumerate(xs)]
    )
    cross_schema = T.StructType([T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("xx", "xy", "rest")])

    def cross(batches):
        xx = np.zeros((p, p))
        xy = np.zeros(p)
        yy = 0.0
        n = 0
        for b in batches:
            xm = b[[f"__x{i}" for i in range(p)]].to_numpy(dtype=float)
            yv = b["__y"].to_numpy(dtype=float)
            xx += xm.T @ xm
            xy += xm.T @ yv
            yy += float(yv @ yv)
            n += len(yv)
        yield pd.DataFrame({"xx": [xx.ravel().tolist()], "xy": [xy.tolist()], "rest": [[yy, float(n)]]})

    size_schema = T.StructType([T.StructField("size", T.LongType()), T.StructField("m", T.LongType()),
                                T.StructField("c", T.ArrayType(T.DoubleType())), T.StructField("d", T.ArrayType(T.DoubleType())),
                                T.StructField("e", T.DoubleType())])

    def by_size(batches):
        sums: dict[int, list] = {}
        for pdf in batches:
            for size, g in pdf.groupby("__n"):
                x = g[[f"__s{i}" for i in range(p)]].to_numpy(dtype=float)
                sy = g["__sy"].to_numpy(dtype=float)
                acc = sums.setdefault(int(size), [0, np.zeros((p, p)), np.zeros(p), 0.0])
                for k, more in enumerate((len(g), x.T @ x, x.T @ sy, float(sy @ sy))):
                    acc[k] += more
        out = [(size, m, c.ravel().tolist(), d.tolist(), e) for size, (m, c, d, e) in sums.items()]
        yield pd.DataFrame(out, columns=["size", "m", "c", "d", "e"])

    rows = df.select(F.col(y).alias("__y"), *[F.col(x).alias(f"__x{i}") for i, x in enumerate(xs)])
    sums = _sum_arrays(rows.mapInPandas(cross, cross_schema), {"xx": p * p, "xy": p, "rest": 2})
    xx, xy, (yy, n) = sums["xx"].reshape(p, p), sums["xy"], sums["rest"]

    def add_up(part: pd.DataFrame) -> pd.DataFrame:
        total = lambda c: np.sum(np.stack(part[c].to_numpy()), axis=0).tolist()
        return pd.DataFrame([(part["size"].iloc[0], part["m"].sum(), total("c"), total("d"), part["e"].sum())], columns=part.columns)

    # Partitions' sums are added up on executors; one row per distinct group size comes back.
    sizes: dict[int, list] = {}
    for r in per_group.mapInPandas(by_size, size_schema).groupBy("size").applyInPandas(add_up, size_schema).collect():
        acc = sizes.setdefault(r["size"], [0, np.zeros((p, p)), np.zeros(p), 0.0])
        acc[0] += r["m"]
        acc[1] += np.array(r["c"]).reshape(p, p)
        acc[2] += np.array(r["d"])
        acc[3] += r["e"]
    return xx, xy, yy, int(n), sizes


def reml_from_stats(xx, xy, yy, n, sizes):
    """Maximise the restricted likelihood over theta = s_u^2 / s_e^2 given sufficient statistics."""
    p = xx.shape[0]

    def evaluate(theta):
        hx = xx.copy()
        hy = xy.copy()
        hyy = yy
        logdet_h = 0.0
        for size, (m, c, d, e) in sizes.items():
            gamma = theta / (1.0 + size * theta)
            hx -= gamma * c
            hy -= gamma * d
            hyy -= gamma * e
            logdet_h += m * math.log1p(size * theta)
        beta = np.linalg.solve(hx, hy)
        rss = hyy - beta @ hy
        s2 = rss / (n - p)
        sign, logdet_x = np.linalg.slogdet(hx)
        ll = -0.5 * ((n - p) * math.log(s2) + logdet_h + logdet_x)
        return ll, beta, s2

    # Golden-section search over log(theta), with theta = 0 as the boundary candidate.
    lo, hi = -15.0, 10.0
    phi = (math.sqrt(5) - 1) / 2
    c1 = hi - phi * (hi - lo)
    c2 = lo + phi * (hi - lo)
    f1 = evaluate(math.exp(c1))[0]
    f2 = evaluate(math.exp(c2))[0]
    for _ in range(200):
        if f1 > f2:
            hi, c2, f2 = c2, c1, f1
            c1 = hi - phi * (hi - lo)
            f1 = evaluate(math.exp(c1))[0]
        else:
            lo, c1, f1 = c1, c2, f2
            c2 = lo + phi * (hi - lo)
            f2 = evaluate(math.exp(c2))[0]
        if hi - lo < 1e-10:
            break
    theta = math.exp((lo + hi) / 2)
    best = evaluate(theta)
    zero = evaluate(0.0)
    if zero[0] >= best[0]:
        theta, best = 0.0, zero
    _, beta, s2 = best
    return beta, math.sqrt(theta * s2), math.sqrt(s2)


def identified_terms(xx: np.ndarray, tol: float = 1e-9) -> list[int]:
    """The columns of a design that the columns before them do not determine, from its cross products."""
    kept: list[int] = []
    for j in range(len(xx)):
        left = xx[j, j]
        if kept:
            left -= xx[j, kept] @ np.linalg.solve(xx[np.ix_(kept, kept)], xx[kept, j])
        if left > tol * max(xx[j, j], 1e-300):
            kept.append(j)
    return kept


def random_intercept_reml(df: DataFrame, y: str, xs: Sequence[str], group: str):
    """Fixed effects, random-intercept SD and residual SD of ``y ~ xs + (1 | group)`` by REML.

    ``xs`` should include an intercept column if one is wanted. A term that the terms before it determine,
    such as the dummy of a class that does not occur, gets None.
    """
    xx, xy, yy, n, sizes = _design_partials(df, y, xs, group)
    kept = identified_terms(xx)
    pick = np.ix_(kept, kept)
    sizes = {size: (m, c[pick], d[kept], e) for size, (m, c, d, e) in sizes.items()}
    beta, sd_u, sd_e = reml_from_stats(xx[pick], xy[kept], yy, n, sizes)
    estimates = {xs[k]: float(b) for k, b in zip(kept, beta)}
    return {x: estimates.get(x) for x in xs}, sd_u, sd_e
